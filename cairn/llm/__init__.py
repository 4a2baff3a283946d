"""Operators for preparing language-model training corpora: quality scoring, duplicate
removal, mixing, tokenising and search, each over whole tables of documents."""
