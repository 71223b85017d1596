"""Preparation of text corpora for language-model training.

Each module holds one operator over documents, conversations or vectors;
``jobs`` applies them to the tables of a corpus folder. Nothing else in the
package imports this subpackage.
"""
