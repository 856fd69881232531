"""Operators that turn raw web pages and texts into language-model training data:
text extraction, tokenizing, duplicate removal, filtering, archives and chat
formatting.  Nothing else in the library imports this subpackage."""
