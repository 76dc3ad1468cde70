"""Purchase prediction for e-commerce sessions."""
