"""A NumPy implementation of Mnih and Hinton's hierarchical log-bilinear language model over token ids.

The embeddings of the two preceding tokens are multiplied by position-specific matrices and summed to
give a predicted vector. Tokens are the leaves of a binary tree. At each internal node, the log odds of
branching right are the unigram log odds plus the dot product of the node embedding and that vector.
The last coordinate of the prediction is fixed at 1, which gives each node a bias term.

Branch probabilities sum to 1 at every node, so no normalisation over the vocabulary is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np

from effortbook.llm.arrays import logistic, lengths_to_offsets, concat_ranges

# Reserved ids: end of text (also pads the context before the first token) and out-of-vocabulary words.
END, RARE = 0, 1

_BATCH_TOKENS = 2_048
_LEARNING_RATE, _INITIAL_SQUARES = 0.25, 1.0
_SCORING_BATCH_SIZE = 8_192

# The top levels have so few nodes that training is fastest when every token is scored against all of them.
_TOP_LEVELS = 7


@dataclass(frozen=True)
class TokenTree:
    """A binary tree that halves the probability mass at each node, so that frequent tokens have short paths.

    Node n routes ids >= n to the right. No internal node is numbered 0, so 0 in `children` marks a leaf.
    """

    root: int
    children: np.ndarray
    log_odds: np.ndarray
    depths: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> "TokenTree":
        """Build the tree from the positive integer `counts` of two or more token ids."""
        cumsum = lengths_to_offsets(counts)
        size = len(counts)
        children = np.zeros(2 * size, np.int32)
        log_odds = np.zeros(size, np.float32)
        depths = np.zeros(size, np.int8)
        low, high, slots, depth = np.array([0]), np.array([size]), np.array([0]), 0
        while len(low):
            nodes = np.searchsorted(cumsum, (cumsum[low] + cumsum[high]) // 2).clip(
                low + 1, high - 1
            )
            children[slots] = nodes
            log_odds[nodes] = np.log(
                (cumsum[high] - cumsum[nodes]) / (cumsum[nodes] - cumsum[low])
            )
            low, high, slots = (
                np.append(low, nodes),
                np.append(nodes, high),
                np.append(2 * nodes, 2 * nodes + 1),
            )
            depths[low] = depth = depth + 1
            low, high, slots = [values[high - low > 1] for values in (low, high, slots)]
        return cls(int(children[0]), children, log_odds, depths)

    def deepest_first(self, ids: np.ndarray) -> np.ndarray:
        """Return the indices that sort `ids` by descending depth, as `levels` requires."""
        return np.argsort(-self.depths[ids], kind="stable")

    def levels(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per level, the nodes for the prefix of `ids` that reaches it and whether each id branches right."""
        nodes = np.full(len(ids), self.root, np.int32)
        while num_active := np.count_nonzero(nodes):
            nodes = nodes[:num_active]
            is_right = ids[:num_active] >= nodes
            yield nodes, is_right
            nodes = self.children.take(2 * nodes + is_right)


@dataclass(frozen=True)
class LogBilinear:
    """A token `tree` and its `weights`, which stack node embeddings, context embeddings and position matrices.

    Ids are ordered by frequency. Target ids >= `vocabulary` and context ids >= `contexts` are
    mapped to `RARE`.
    """

    tree: TokenTree
    contexts: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, contexts: int, dimensions: int, seed: int
    ) -> "LogBilinear":
        """Initialise a model that predicts the unigram distribution of `counts` regardless of context."""
        weights = np.zeros(
            (len(counts) + contexts + 2 * dimensions, dimensions), np.float32
        )
        model = cls(TokenTree.of(counts), contexts, weights)
        _, context_embs, matrices = model.parts()
        vocab_embs = context_embs[: len(counts)]
        np.random.default_rng(seed).standard_normal(dtype=np.float32, out=vocab_embs)
        vocab_embs *= dimensions**-0.5
        matrices[:] = np.tile(np.eye(dimensions), (2, 1))
        return model

    @property
    def vocabulary(self) -> int:
        """The size of the output vocabulary."""
        return len(self.tree.depths)

    def parts(self) -> list[np.ndarray]:
        """Return views of the node embeddings, the context embeddings and the two stacked position matrices."""
        return np.split(
            self.weights, [self.vocabulary, self.vocabulary + self.contexts]
        )

    def targets(self, ids: np.ndarray) -> np.ndarray:
        """Map `ids` to tree leaves, using `RARE` for out-of-vocabulary ids."""
        return np.where(ids < self.vocabulary, ids, RARE)

    def histories(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the context ids one and two positions before each token in a batch of texts."""
        context_ids = np.where(ids < self.contexts, ids, RARE)
        positions = concat_ranges(0, np.diff(offsets))
        return np.column_stack(
            [
                np.where(positions >= lag, np.roll(context_ids, lag), END)
                for lag in (1, 2)
            ]
        )

    def predict(self, histories: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings and the predicted vector for each history."""
        _, context_embs, matrices = self.parts()
        inputs = context_embs.take(histories, axis=0).reshape(len(histories), -1)
        predicted = inputs @ matrices
        predicted[:, -1] = 1
        return inputs, predicted


class Trainer:
    """Trains a copy of a model by gradient ascent on the log-likelihood, using row-wise Adagrad."""

    def __init__(self, model: LogBilinear, seed: list[int]):
        self.model = replace(model, weights=model.weights.copy())
        self.visits = np.zeros(len(model.weights))
        self.squares = np.full(len(model.weights), _INITIAL_SQUARES, np.float32)
        self.slots = np.zeros(len(model.weights), np.int32)
        self.cells = np.arange(2 * _BATCH_TOKENS * model.weights.shape[1]).reshape(
            2 * _BATCH_TOKENS, -1
        )
        levels = model.tree.levels(
            model.tree.deepest_first(np.arange(model.vocabulary))
        )
        self.top = np.unique(
            np.concatenate([nodes for nodes, _ in islice(levels, _TOP_LEVELS)])
        )
        self.top_columns = np.searchsorted(self.top, np.arange(model.vocabulary))
        self.random = np.random.default_rng(seed)

    def _move(
        self, rows: np.ndarray, gradients: np.ndarray, visit_counts: np.ndarray
    ) -> None:
        """Apply one Adagrad update to `rows`, which must be distinct."""
        self.visits[rows] += visit_counts
        self.squares[rows] = sum_squares = self.squares.take(rows) + np.einsum(
            "ij,ij->i", gradients, gradients
        )
        updated = np.einsum(
            "i,ij->ij", _LEARNING_RATE / np.sqrt(sum_squares), gradients
        )
        updated += self.model.weights.take(rows, axis=0)
        self.model.weights[rows] = updated

    def _apply(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Deduplicate `rows` without sorting, sum the `gradients` per row and apply the update."""
        self.slots[rows] = positions = np.arange(len(rows), dtype=np.int32)
        is_representative = self.slots.take(rows) == positions
        unique_idx = np.flatnonzero(is_representative)
        dup_idx = np.flatnonzero(~is_representative)
        unique_rows = rows.take(unique_idx)
        summed = gradients.take(unique_idx, axis=0)
        self.slots[unique_rows] = positions[: len(unique_rows)]
        slots = self.slots.take(rows.take(dup_idx))
        np.add.at(
            summed.ravel(),
            self.cells.take(slots, axis=0).ravel(),
            gradients.take(dup_idx, axis=0).ravel(),
        )
        self._move(
            unique_rows, summed, 1 + np.bincount(slots, minlength=len(unique_rows))
        )

    def _step_at_top(
        self, predicted: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Update the nodes in the top `levels` with dense matrix products and return the gradient for `predicted`."""
        nodes, is_right = map(np.concatenate, zip(*levels))
        top_embs = self.model.weights[self.top]
        columns = self.top_columns.take(nodes)
        flat_idx = (
            concat_ranges(0, np.array([len(level) for level, _ in levels]))
            * len(top_embs)
            + columns
        )
        errors = predicted @ top_embs.T
        path_errors = is_right - logistic(
            self.model.tree.log_odds.take(nodes) + errors.take(flat_idx)
        )
        errors.fill(0)
        errors.ravel()[flat_idx] = path_errors
        self._move(
            self.top,
            errors.T @ predicted,
            np.bincount(columns, minlength=len(top_embs)),
        )
        return errors @ top_embs

    def _step(self, histories: np.ndarray, ids: np.ndarray) -> None:
        """Take one gradient step along the tree paths to `ids`, which must be sorted by descending depth."""
        tree, (node_embs, context_embs, matrices) = self.model.tree, self.model.parts()
        (inputs, predicted), levels = self.model.predict(histories), tree.levels(ids)
        predicted_grad = self._step_at_top(predicted, list(islice(levels, _TOP_LEVELS)))
        for nodes, is_right in levels:
            level_preds = predicted[: len(nodes)]
            level_embs = node_embs.take(nodes, axis=0)
            errors = is_right - logistic(
                tree.log_odds.take(nodes)
                + np.einsum("ij,ij->i", level_preds, level_embs)
            )
            predicted_grad[: len(nodes)] += np.einsum("i,ij->ij", errors, level_embs)
            self._apply(
                nodes.astype(np.intp), np.einsum("i,ij->ij", errors, level_preds)
            )

        predicted_grad[:, -1] = 0
        rows = [
            len(node_embs) + histories.ravel(),
            len(node_embs) + len(context_embs) + np.arange(len(matrices)),
        ]
        gradients = [
            (predicted_grad @ matrices.T).reshape(histories.size, -1),
            inputs.T @ predicted_grad,
        ]
        self._apply(np.concatenate(rows), np.vstack(gradients))

    def learn(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Train for one pass over the tokens of the given texts, in shuffled mini-batches."""
        histories = self.model.histories(ids, offsets)
        targets = self.model.targets(ids)
        order = self.random.permutation(len(ids))
        for start in range(0, len(order), _BATCH_TOKENS):
            batch = order[start : start + _BATCH_TOKENS]
            batch = batch[self.model.tree.deepest_first(targets[batch])]
            self._step(histories[batch], targets[batch])


class Scorer:
    """Computes exactly normalised log-probabilities under a trained model."""

    def __init__(self, model: LogBilinear):
        self.model = model

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each token in a batch of texts, given its context."""
        tree = self.model.tree
        histories = self.model.histories(ids, offsets)
        targets = self.model.targets(ids)
        scores = np.zeros(len(ids))
        for start in range(0, len(ids), _SCORING_BATCH_SIZE):
            batch = start + tree.deepest_first(
                targets[start : start + _SCORING_BATCH_SIZE]
            )
            (_, predicted), log_probs = self.model.predict(histories[batch]), np.zeros(
                len(batch)
            )
            for nodes, is_right in tree.levels(targets[batch]):
                level_embs = self.model.weights.take(nodes, axis=0)
                log_odds = tree.log_odds.take(nodes) + np.einsum(
                    "ij,ij->i", predicted[: len(nodes)], level_embs
                )
                branch_log_odds = np.where(is_right, log_odds, -log_odds)
                log_probs[: len(nodes)] += np.minimum(branch_log_odds, 0) - np.log1p(
                    np.exp(-np.abs(branch_log_odds))
                )
            scores[batch] = log_probs
        return scores
