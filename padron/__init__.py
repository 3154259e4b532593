"""Padrón: a master person registry built from disparate exports, with analytics on top."""

__version__ = "0.1.0"
