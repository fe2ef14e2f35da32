"""Marts, reports and analyses, implemented as DataFrame transformations.

An argument named ``rentals`` is the typed fact table from ``facts.parse_rentals``. Arguments named
``uploads``, ``vehicles``, ``users`` and ``locations`` are unparsed rows from ``Dataset.conform``.
"""
