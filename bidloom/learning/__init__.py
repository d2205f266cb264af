"""Machine learning models trained on the store and the page corpus."""
