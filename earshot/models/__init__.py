"""Models trained on reviews and mentions. All training and inference run on the cluster."""
