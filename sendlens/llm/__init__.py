"""Operators that prepare text for training language models.

Every module holds one operator with a general interface and the job that
applies it to the landed tables. Nothing outside this package imports it.
"""
