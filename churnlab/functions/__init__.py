"""Column expressions shared by the operators."""

from churnlab.functions.urls import repo_owner, repo_short_name, repo_full_name
from churnlab.functions.files import loose_extension, strict_extension, email_domain
from churnlab.functions.text import tokens, ASCII_PUNCTUATION_CLASS
from churnlab.functions.ids import vertex_id

__all__ = [
    "repo_owner",
    "repo_short_name",
    "repo_full_name",
    "loose_extension",
    "strict_extension",
    "email_domain",
    "tokens",
    "ASCII_PUNCTUATION_CLASS",
    "vertex_id",
]
