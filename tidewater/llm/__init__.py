"""Operators for preparing language-model training text.

Each module holds one operator as DataFrame functions with their own
parameters, followed by the job that applies it to the named tables.
"""
