"""Models beyond plain TF-IDF, fitted from the same corpus and messages."""
