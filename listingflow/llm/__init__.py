"""Operators for preparing language-model training text.

Each module holds one operator over a table of documents; ``queries`` applies
them to the tables of a data folder.  Nothing else in the library imports this
package.
"""
