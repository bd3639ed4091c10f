"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this package. ``queries`` applies each operator to a directory of tables.

Every operator returns an empty result for empty input. There is no limit on text length, but each text is a single
row and must fit in one task's memory. Allow about 30 bytes of memory per character of prose, and 80 bytes per
character of an unbroken character sequence.
"""
