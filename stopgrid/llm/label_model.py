"""Weak supervision label model that estimates rule accuracies from their agreement, without labelled data."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BAD, ABSTAIN, GOOD = 0, 1, 2

# Priors for P(vote | class) and P(class). Classes (rows) are ordered bad, good;
# votes (columns) are ordered bad, abstain, good.
_VOTE_PRIORS = np.array([[0.5, 0.25, 0.25], [0.01, 0.19, 0.8]])
_CLASS_PRIORS = np.array([0.5, 0.5])


@dataclass(frozen=True)
class LabelModel:
    """Generative model of rule votes, assumed conditionally independent given the class (Dawid and Skene, 1979).

    ``classes`` holds the proportions of bad and good documents. ``votes[class, rule, vote]`` holds
    P(vote | class) for each rule.
    """

    classes: np.ndarray
    votes: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, prior_weight: float = 0.01
    ) -> LabelModel:
        """Fit the model to vote pattern counts, running expectation-maximisation until convergence.

        ``prior_weight`` is the strength of the prior as a fraction of the document count. The prior determines
        which class is the bad one, and prevents a clean corpus from being split on an irrelevant feature.
        """
        one_hot_votes = np.eye(3)[patterns]
        weights = counts / max(counts.sum(), 1)
        class_prior = prior_weight * _CLASS_PRIORS
        initial_vote_probs = np.repeat(_VOTE_PRIORS[:, None], patterns.shape[1], axis=1)
        vote_prior = class_prior[:, None, None] * initial_vote_probs

        model = cls(_CLASS_PRIORS, initial_vote_probs)
        best_objective = -np.inf
        while True:
            log_joint = np.log(model.classes) + np.einsum(
                "prv,crv->pc", one_hot_votes, np.log(model.votes)
            )
            log_evidence = np.logaddexp.reduce(log_joint, axis=1)
            objective = (
                weights @ log_evidence
                + class_prior @ np.log(model.classes)
                + np.sum(vote_prior * np.log(model.votes))
            )
            if objective < best_objective + 1e-10:
                return model
            weighted_posteriors = (
                np.exp(log_joint - log_evidence[:, None]) * weights[:, None]
            )
            class_mass = weighted_posteriors.sum(axis=0) + class_prior
            vote_mass = (
                np.einsum("pc,prv->crv", weighted_posteriors, one_hot_votes)
                + vote_prior
            )
            model = cls(
                class_mass / class_mass.sum(), vote_mass / class_mass[:, None, None]
            )
            best_objective = objective

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each rule, excluding abstentions."""
        joint = self.classes[:, None, None] * self.votes
        return (joint[0, :, BAD] + joint[1, :, GOOD]) / joint[:, :, [BAD, GOOD]].sum(
            axis=(0, 2)
        )

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.classes[1] / self.classes[0]))

    @property
    def vote_log_odds(self) -> np.ndarray:
        """Contribution of each (rule, vote) pair to the log odds that a document is good."""
        return np.log(self.votes[1] / self.votes[0])
