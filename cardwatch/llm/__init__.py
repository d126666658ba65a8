"""Operators that prepare a text corpus for language-model training: language
mixtures, source mixing, benchmark decontamination, class-based language-model
scores, page extraction, near-duplicates, secrets, licences and quality.

Each module holds one operator with its own general interface. ``queries``
applies the operators to the tables under a folder.
"""
