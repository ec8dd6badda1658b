"""The five standard reports on the store, and their CSV export."""
