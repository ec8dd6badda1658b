"""Data quality checks for the store and its inputs. They are read-only and return their findings."""
