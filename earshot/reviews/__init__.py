"""Product reviews: review service requests and responses, crawls and review content analysis."""
