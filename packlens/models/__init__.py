"""Text encoders, feature scaling and the category and subcategory models."""
