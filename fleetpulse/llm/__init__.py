"""Preparation of text corpora for model training: counting, labelling, cleaning, mixing, packing."""
