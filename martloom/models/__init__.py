"""Models trained on purchase and text data. Each job saves its model and reports evaluation metrics."""
