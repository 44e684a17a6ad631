"""Main content extraction for web pages, using boosted trees over DOM nodes and whole-tree decoding."""

from tillbook.llm.extraction.extractor import Extractor, fit_extractor

__all__ = ["Extractor", "fit_extractor"]
