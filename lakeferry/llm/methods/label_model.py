"""A generative model that infers a latent binary label from noisy, correlated labelling functions.

Given the label, each labelling function (LF) fires with a probability that may depend on one other
LF, its parent in the Chow-Liu tree (Chow and Liu, 1968). This avoids double-counting redundant LFs.
The tree and probabilities are estimated by expectation-maximization, as in data programming
(Ratner et al., 2016). Ground-truth labels are optional, but anchor the estimate when provided.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lakeferry.llm.common.training import sigmoid

MAX_ITERATIONS = 1_000
CONVERGENCE_TOLERANCE = 1e-5
PSEUDO_COUNT = 0.05

UNLABELLED_WEIGHT = 0.25
"""Maximum total weight of unlabelled rows relative to labelled rows, if any. Without this cap, they
bias the two classes towards whichever split explains the most votes (Nigam et al., 2000)."""


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured label model, where ``joint[y, i, j, a, b]`` is P(y, LF i = a, LF j = b).

    ``parents`` holds the index of each LF's parent; the root is its own parent.
    """

    joint: np.ndarray
    parents: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each LF's vote equals the label."""
        marginals = self._alone()
        return marginals[0, :, 0] + marginals[1, :, 1]

    @property
    def dependencies(self) -> np.ndarray:
        """The conditional mutual information of each pair of LFs given the label, in nats."""
        return _mutual_information(self.joint)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of binary votes."""
        lf_idx = np.arange(len(self.parents))
        parent_votes = votes[:, self.parents]
        joint_probs = self.joint[:, lf_idx, self.parents, votes, parent_votes]
        priors = self.joint[:, 0, 0].sum(axis=(1, 2))[:, None]
        parent_probs = self._alone()[:, self.parents, parent_votes]
        parent_probs[:, :, self.parents == lf_idx] = priors[:, :, None]
        log_joint = np.log(priors) + np.log(joint_probs / parent_probs).sum(axis=2)
        return sigmoid(log_joint[1] - log_joint[0])

    def _alone(self) -> np.ndarray:
        return self.joint[:, :, 0].sum(axis=3)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit a model to ``votes`` weighted by ``counts``. ``labels`` are 0, 1 or NaN (unlabelled)."""
    unlabelled = np.isnan(labels)
    if unlabelled.any() and not unlabelled.all():
        discount = min(
            1, UNLABELLED_WEIGHT * counts[~unlabelled].sum() / counts[unlabelled].sum()
        )
        counts = np.where(unlabelled, discount * counts, counts)
    posteriors = 1 - 0.5 ** votes.sum(axis=1)
    one_hot = np.eye(2)[votes]
    for _ in range(MAX_ITERATIONS):
        soft_labels = np.where(unlabelled, posteriors, labels)
        weights = counts * np.stack([1 - soft_labels, soft_labels])
        joint = (
            np.einsum("yn,nia,njb->yijab", weights, one_hot, one_hot, optimize=True)
            + PSEUDO_COUNT
        )
        joint /= joint[:, 0, 0].sum()
        model = LabelModel(joint, _maximum_spanning_tree(_mutual_information(joint)))
        prev_posteriors = posteriors
        posteriors = model.posterior(votes)
        if np.allclose(posteriors, prev_posteriors, rtol=0, atol=CONVERGENCE_TOLERANCE):
            break
    return model


def _mutual_information(joint: np.ndarray) -> np.ndarray:
    marginal_i = joint.sum(axis=4, keepdims=True)
    marginal_j = joint.sum(axis=3, keepdims=True)
    independent = marginal_i * marginal_j / joint.sum(axis=(3, 4), keepdims=True)
    return (joint * np.log(joint / independent)).sum(axis=(0, 3, 4))


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, using Prim's method from node 0."""
    parents = np.zeros(len(edge_weights), np.int64)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
