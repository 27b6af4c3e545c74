"""Extraction, selection and the catalogue contract as DataFrame -> DataFrame operators."""
