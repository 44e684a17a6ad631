"""Text scoring with a smoothed n-gram model, implemented as a weighted automaton with failure arcs."""

from tillbook.llm.backoff.joint import train_and_score
from tillbook.llm.backoff.scoring import score_texts
from tillbook.llm.backoff.training import NgramModel, Smoothing, train_model

__all__ = ["NgramModel", "Smoothing", "score_texts", "train_and_score", "train_model"]
