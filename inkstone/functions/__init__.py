"""Column functions and small per-row helpers: class dictionary, logits, pixels, PNG decoding."""
