"""Column expressions shared by the operators."""

from tarmac.functions.numbers import is_integer_text, is_missing, number_rule, null_sentinel
from tarmac.functions.hashing import hash_bucket

__all__ = ["is_integer_text", "is_missing", "number_rule", "null_sentinel", "hash_bucket"]
