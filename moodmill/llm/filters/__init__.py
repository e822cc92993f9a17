"""Training data filters for low-quality text, benchmark contamination and secrets."""
