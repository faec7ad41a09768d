"""Inference and training for a linear-chain conditional random field (CRF) that labels lines as good or bad.

The probability of a labeling of a document's lines is proportional to

    exp(sum of the unary scores of its good lines + coupling * number of adjacent line pairs with equal labels),

where a line's unary score is linear in the features of the previous, current and next lines (Lafferty, McCallum and
Pereira, ICML 2001). The parameter vector holds the unary weights followed by the coupling.
"""

from __future__ import annotations

import numpy as np

from outskirts.llm.arrays import lengths_to_offsets

# Under the prior, a line has 9:1 odds of being good and tends to have the same label as its neighbors.
PRIOR_LOG_ODDS = 2.2
PRIOR_COUPLING = 1.0
RIDGE = 0.02

# Assumed fraction of mislabeled documents. Prevents any single label from dominating the fit.
LABEL_NOISE = 0.02

MAX_STEPS = 40


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class Chains:
    """A batch of documents flattened into lines. `n_lines` is per document; `features` and `lengths` are per line."""

    def __init__(
        self, n_lines: np.ndarray, features: np.ndarray, lengths: np.ndarray
    ) -> None:
        self.n_documents = len(n_lines)
        self.owner = np.repeat(np.arange(self.n_documents), n_lines)
        self.shares = lengths / self.total(lengths)[self.owner]

        offsets = lengths_to_offsets(n_lines)
        longest_first = np.argsort(-n_lines)
        self._first = offsets[:-1][longest_first]
        self._last = offsets[1:][longest_first] - 1
        self._n_longer = np.searchsorted(
            -n_lines[longest_first], -np.arange(1, n_lines.max(initial=0))
        )

        has_previous = np.diff(self.owner, prepend=-1) == 0
        self._has_next = np.diff(self.owner, append=-1) == 0
        # At document boundaries, use the line's own features for the missing neighbor.
        prev_features = features[np.arange(len(features)) - has_previous]
        next_features = features[np.arange(len(features)) + self._has_next]
        self.inputs = np.column_stack(
            [
                np.ones(len(features)),
                has_previous,
                self._has_next,
                features,
                prev_features - features,
                next_features - features,
            ]
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values by document."""
        return np.bincount(self.owner, values, self.n_documents).astype(float)

    def marginals(
        self, parameters: np.ndarray, unary_offset: np.ndarray | float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get each line's probabilities of being good and of matching the next line's label.

        Messages are log odds. Each step advances all documents by one line. `unary_offset` is added to the unary scores.
        """
        unary_scores = np.einsum("ij,j->i", self.inputs, parameters[:-1]) + unary_offset
        coupling = parameters[-1]

        def propagate_beliefs(start_indices: np.ndarray, direction: int) -> np.ndarray:
            belief = unary_scores.copy()
            for step, n_active in enumerate(self._n_longer, 1):
                indices = start_indices[:n_active] + direction * step
                prev_belief = belief[indices - direction]
                belief[indices] += np.logaddexp(
                    prev_belief + coupling, 0
                ) - np.logaddexp(prev_belief, coupling)
            return belief

        forward = propagate_beliefs(self._first, 1)
        backward = propagate_beliefs(self._last, -1)
        next_backward = np.roll(backward, -1)
        p_same_label = _sigmoid(
            coupling
            + np.logaddexp(forward + next_backward, 0)
            - np.logaddexp(forward, next_backward)
        )
        return (
            _sigmoid(forward + backward - unary_scores),
            p_same_label * self._has_next,
        )

    def scores(self, parameters: np.ndarray) -> np.ndarray:
        """Return each document's expected length-weighted fraction of good lines, or 0 if it has no lines."""
        return self.total(self.shares * self.marginals(parameters)[0]).clip(0, 1)

    def score_slopes(self, parameters: np.ndarray) -> np.ndarray:
        """Compute the Jacobian of the document scores with respect to the parameters.

        Derivatives of marginals are covariances and therefore symmetric, so a central difference that perturbs the
        unary scores by the lines' length weights yields all of them at once (Domke, NIPS 2010).
        """
        epsilon = 1e-4
        marginals_plus, marginals_minus = (
            self.marginals(parameters, sign * epsilon * self.shares) for sign in (1, -1)
        )
        unary_grad, pairwise_grad = (
            (plus - minus) / (2 * epsilon)
            for plus, minus in zip(marginals_plus, marginals_minus)
        )
        return np.column_stack(
            [
                *(self.total(unary_grad * column) for column in self.inputs.T),
                self.total(pairwise_grad),
            ]
        )


def fit_parameters(chains: Chains, is_good: np.ndarray) -> np.ndarray:
    """Fit the parameters by Fisher scoring so that document scores best predict the document labels.

    Line labels are latent, so a good document can still contain bad lines.
    """
    prior = np.concatenate(
        [[PRIOR_LOG_ODDS], np.zeros(chains.inputs.shape[1] - 1), [PRIOR_COUPLING]]
    )

    def evaluate(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        p_good = LABEL_NOISE + (1 - 2 * LABEL_NOISE) * chains.scores(parameters)
        neg_log_likelihood = -np.log(np.where(is_good, p_good, 1 - p_good)).sum()
        return (
            neg_log_likelihood + RIDGE / 2 * np.sum((parameters - prior) ** 2),
            p_good,
        )

    parameters = prior
    loss, p_good = evaluate(parameters)
    for _ in range(MAX_STEPS):
        jacobian = (1 - 2 * LABEL_NOISE) * chains.score_slopes(parameters)
        weighted_jacobian_t = jacobian.T / (p_good * (1 - p_good))
        gradient = weighted_jacobian_t @ (p_good - is_good) + RIDGE * (
            parameters - prior
        )
        step = np.linalg.solve(
            weighted_jacobian_t @ jacobian + RIDGE * np.eye(len(prior)), gradient
        )
        while (trial := evaluate(parameters - step))[0] > loss:
            step /= 2
        parameters, improvement = parameters - step, loss - trial[0]
        loss, p_good = trial
        if improvement <= 1e-4 * loss:
            break
    return parameters
