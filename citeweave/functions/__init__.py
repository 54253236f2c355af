"""Column-level helpers shared by the operators."""
from citeweave.functions.ordering import first_non_null, first_per_key

__all__ = [
            "first_non_null", "first_per_key"]
