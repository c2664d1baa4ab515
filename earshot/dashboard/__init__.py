"""Parsers for social-listening dashboard captures. A run is one visit for one search and has three captures."""

SUB_QUERY = "query1"
CAPTURE_COLUMNS = ("activity_json", "sentiment_json", "page_html")
