"""Generic DataFrame operators, independent of the rental schema."""

from reelstar.operators.numbering import number_large, number_small, partitions_for
from reelstar.operators.versions import latest_versions, merge_latest

__all__ = ["latest_versions", "merge_latest", "number_large", "number_small", "partitions_for"]
