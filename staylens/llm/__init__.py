"""Preparation of text corpora for model training: filtering, de-duplication, scoring, packing and archives."""
