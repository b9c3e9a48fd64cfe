"""Patient-level transformations and the patient master table built from them."""
