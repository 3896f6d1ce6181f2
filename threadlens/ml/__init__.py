"""Model fitting and evaluation on MLlib."""
