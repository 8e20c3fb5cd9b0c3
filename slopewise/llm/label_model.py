"""Estimate each rule's reliability from vote agreement alone, without labels (Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np

BAD, ABSTAIN, GOOD = -1, 0, 1

# Vote pseudocounts (bad, abstain, good) for every rule on bad and on good documents. The prior assumes rules are more
# often right than wrong, which prevents label switching and stabilizes the fit when one class has too few documents.
_PRIOR_VOTES = np.array([[5.0, 3.0, 2.0], [0.2, 2.8, 7.0]])
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Latent class model (good or bad) with conditionally independent rules, each with its own vote probabilities."""

    good_share: float
    vote_chances: np.ndarray
    """Vote probabilities, indexed by rule, class (bad, good) and vote (bad, abstain, good)."""

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Run expectation-maximization on the distinct vote patterns, weighted by their document counts."""
        one_hot_votes = np.eye(3)[patterns - BAD]
        # Initialize P(good) to 1 for no BAD votes, 0.5 for one, and 0 for two or more.
        p_good = np.clip(1 - (patterns == BAD).sum(axis=1) / 2, 0, 1)
        for _ in range(_MAX_ITERATIONS):
            class_counts = np.stack([1 - p_good, p_good], axis=1) * counts[:, None]
            votes = np.einsum("pc,prv->rcv", class_counts, one_hot_votes) + _PRIOR_VOTES
            model = cls(
                (class_counts[:, 1].sum() + 1) / (counts.sum() + 2),
                votes / votes.sum(axis=2, keepdims=True),
            )
            log_odds = model.prior_log_odds + np.einsum(
                "prv,rv->p", one_hot_votes, model.vote_weights
            )
            p_good, prev_p_good = 0.5 + 0.5 * np.tanh(log_odds / 2), p_good
            if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
                break
        return model

    @property
    def prior_log_odds(self) -> float:
        """The log odds that a document is good before any vote is observed."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def vote_weights(self) -> np.ndarray:
        """The log-likelihood ratio added to the log odds, per rule and vote."""
        return np.log(self.vote_chances[:, 1] / self.vote_chances[:, 0])

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each rule is correct, given that it does not abstain."""
        joint = (
            self.vote_chances
            * np.array([1 - self.good_share, self.good_share])[:, None]
        )
        return (joint[:, 0, 0] + joint[:, 1, 2]) / joint[:, :, [0, 2]].sum(axis=(1, 2))
