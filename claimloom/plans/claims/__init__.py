"""Medical and pharmacy claims in a common schema, and the study evidence derived from them."""
