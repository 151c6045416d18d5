"""A small causal transformer in NumPy: one block of masked self-attention and a feed-forward layer.

Texts are processed in sliding windows. Each window scores its last ``stride`` positions and uses the earlier ones only
as context, so every token is scored exactly once and always has context. A linear distance penalty on the attention
logits (ALiBi; Press et al., 2022) replaces position embeddings.

A full softmax over a subword vocabulary would cost a hundred times as much as the rest of the model. Instead, the
network predicts a token's class, and the within-class probability comes from corpus counts (Goodman, 2001). Classes
are predicted by a three-level hierarchical softmax (Morin and Bengio, 2005), so 1,000 classes need only 30 logits.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property
from itertools import count
from math import prod
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tenura.llm.texts import lengths_to_offsets, segment_positions

# Special token ids: the boundary before and after a text, and the padding after its last token.
BOUNDARY, FILLING = -1, -2

Weights = dict[str, np.ndarray]

_SOFTMAX_LEVELS = 3
_SCORING_BATCH_SIZE = 3072
_TRAINING_BATCH_SIZE = 96
# Sized so that the forward pass, hierarchical softmax and Adam buffers each fit in a core's cache.
_FORWARD_BATCH_SIZE = 96
_TARGET_BATCH_SIZE = 3072
_WEIGHT_UPDATE_BLOCK_SIZE = 32_768
_CACHE_LINE_BYTES = 64
# For nodes with up to this many targets, padding to this size and batching is cheaper than one matmul per node.
_STACKED_TARGETS = 24
# Logits are clipped to this magnitude, so softmax can skip subtracting the row maximum.
_MAX_LOGIT = 40.0


@dataclass(frozen=True)
class TransformerConfig:
    """Model dimensions. The defaults score over a million tokens per second per core."""

    window: int = 16
    stride: int = 12
    width: int = 16
    hidden: int = 32
    classes: int = 1000
    embedded_tokens: int = 4096

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError("the stride has to be from 1 to the length of a window")

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray, add_eos: np.ndarray | bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into windows of ``window + 1`` ids, and return them with each text's window offsets.

        The last ``stride`` ids of a window are targets. Where ``add_eos`` is true, so is the text's closing boundary.
        """
        lengths = np.diff(offsets)
        context_len = self.window + 1 - self.stride
        window_counts = -(-(lengths + add_eos) // self.stride)
        starts = lengths_to_offsets(window_counts * self.stride + context_len)
        padded_ids = np.full(starts[-1] + self.window + 1, FILLING, np.int32)
        for start, text_start, text_end in zip(
            (starts + context_len).tolist(), offsets.tolist(), offsets[1:].tolist()
        ):
            padded_ids[start - context_len : start] = BOUNDARY
            padded_ids[start : start + text_end - text_start] = ids[text_start:text_end]
        padded_ids[
            (starts[:-1] + context_len + lengths)[
                np.broadcast_to(add_eos, lengths.shape)
            ]
        ] = BOUNDARY
        text_idx, window_idx = segment_positions(window_counts)
        return sliding_window_view(padded_ids, self.window + 1)[
            starts[text_idx] + window_idx * self.stride
        ], lengths_to_offsets(window_counts)

    @cached_property
    def branches(self) -> int:
        """The branching factor of the softmax tree, whose leaves are the classes."""
        return next(
            branches
            for branches in count(1)
            if branches**_SOFTMAX_LEVELS >= self.classes
        )

    @cached_property
    def paths(self) -> np.ndarray:
        """The branch indices on the path to each leaf, with one row per level."""
        return np.indices((self.branches,) * _SOFTMAX_LEVELS).reshape(
            _SOFTMAX_LEVELS, -1
        )

    @cached_property
    def spans(self) -> np.ndarray:
        """Each node's level, start leaf and exclusive end leaf as three rows, with nodes in breadth-first order."""
        levels = (
            (level, self.branches ** (_SOFTMAX_LEVELS - level))
            for level in range(_SOFTMAX_LEVELS)
        )
        num_leaves = self.paths.shape[1]
        nodes = [
            (level, start, start + size)
            for level, size in levels
            for start in range(0, num_leaves, size)
        ]
        return np.array(nodes).T.copy()

    @cached_property
    def cells(self) -> np.ndarray:
        """The flat index of each element of the embedding matrix."""
        return np.arange((self.classes + self.embedded_tokens) * self.width).reshape(
            -1, self.width
        )

    @cached_property
    def mask(self) -> np.ndarray:
        """The multiplicative causal attention mask: it decays with distance and is zero for future positions."""
        distances = np.arange(self.window - self.stride, self.window)[
            :, None
        ] - np.arange(self.window)
        return np.where(
            distances >= 0, np.exp(-np.abs(distances - 1) * 12 / self.window), 0
        ).astype(np.float32)


class Lexicon(NamedTuple):
    """Each token id's embedding row, class and within-class log probability. The two special ids come last."""

    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    class_counts: np.ndarray

    @classmethod
    def of(
        cls,
        counts: np.ndarray,
        num_texts: int,
        tokens: Sequence[str],
        shape: TransformerConfig,
    ) -> Self:
        """Assign token ids to classes by corpus frequency.

        The most frequent tokens get one class each, and the rest are binned into classes of equal total count. Both
        groups are sorted alphabetically, since context best predicts a token's prefix. Rare tokens share their class's
        embedding.
        """
        counts = np.append(counts, [0, num_texts]) + 0.01
        by_count = np.argsort(-counts, kind="stable")
        num_frequent = shape.classes * 3 // 4
        alphabetical = np.argsort(np.array([*tokens, "", ""], object), kind="stable")
        is_frequent = np.isin(alphabetical, by_count[:num_frequent])
        frequent_ids = alphabetical[is_frequent]
        tail_ids = alphabetical[~is_frequent]
        classes = np.empty(len(counts), np.intp)
        classes[frequent_ids] = np.arange(len(frequent_ids))
        prefix_sums = np.cumsum(counts[tail_ids]) - counts[tail_ids]
        classes[tail_ids] = num_frequent + prefix_sums / counts[tail_ids].sum() * (
            shape.classes - num_frequent
        )
        rows = classes.copy()
        embedded_ids = by_count[: shape.embedded_tokens]
        rows[embedded_ids] = shape.classes + np.arange(len(embedded_ids))
        counts[FILLING] = 1e-12
        class_counts = np.bincount(classes, counts, shape.branches**_SOFTMAX_LEVELS)
        return cls(
            rows,
            classes,
            np.log(counts / class_counts[classes]).astype(np.float32),
            class_counts,
        )


class _ForwardBuffers(NamedTuple):
    """Activation buffers reused across forward passes.

    ``keys`` holds the transposed states, and ``spare`` is two scratch arrays shaped like ``attention``. Fields from
    ``own`` onward have one row per target. ``mask`` and ``zeros`` are full-size constants, to avoid NumPy broadcasting.
    """

    states: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    mask: np.ndarray
    spare: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    gathered: np.ndarray
    attended: np.ndarray
    final: np.ndarray
    hidden: np.ndarray
    zeros: np.ndarray

    @classmethod
    def blank(cls, shape: TransformerConfig, batch_size: int, dtype: np.dtype) -> Self:
        attn_shape = (batch_size, shape.stride, shape.window)
        num_targets = batch_size * shape.stride
        sizes = [
            (batch_size, shape.window, shape.width),
            (batch_size, shape.width, shape.window),
        ]
        sizes += [
            attn_shape,
            attn_shape,
            (2, *attn_shape),
            *[(num_targets, shape.width)] * 5,
            *[(num_targets, shape.hidden)] * 2,
        ]
        buffers = cls(*(_aligned_zeros(size, dtype) for size in sizes))
        buffers.mask[:] = shape.mask
        return buffers


class _PaddedLeafBatch(NamedTuple):
    """The targets of each last-level node, padded or truncated to a fixed size for a single batched matmul.

    ``members`` holds target indices by node and slot, and ``inputs`` holds their zero-padded inputs. ``slots`` is each
    target's flat index into ``members``, and is not valid for truncated targets.
    """

    members: np.ndarray
    inputs: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, inputs: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Self:
        """Stack each node's slice of ``inputs``, using the last input row as padding."""
        positions = np.arange(_STACKED_TARGETS)
        members = np.where(
            positions < sizes[:, None], starts[:, None] + positions, len(inputs) - 1
        )
        slot_offsets = (np.arange(0, members.size, _STACKED_TARGETS) - starts).repeat(
            sizes
        )
        return cls(
            members,
            inputs.take(members, axis=0),
            slot_offsets + np.arange(len(slot_offsets)),
        )

    def unstack(self, stacked: np.ndarray, out: np.ndarray) -> None:
        """Gather each target's row from ``stacked`` into ``out``."""
        _take_rows(stacked.reshape(self.members.size, -1), self.slots, out)


class _SoftmaxPaths(NamedTuple):
    """Hierarchical softmax activations along each target's path. ``order`` sorts the targets by class.

    ``nodes`` lists the visited nodes not covered by ``stack``, each with its index, views of its inputs and odds, and
    its row slice in the odds of all levels. Inputs are the final states plus a bias column of ones. ``odds`` holds the
    exponentiated logits by level, target and branch, and ``chosen`` holds the flat indices of the branches taken.
    """

    order: np.ndarray
    nodes: list[tuple[int, np.ndarray, np.ndarray, slice]]
    stack: _PaddedLeafBatch | None
    odds: np.ndarray
    chosen: np.ndarray


@dataclass(frozen=True)
class Transformer:
    """A single-head transformer. The query/key and value/output projections each merge into one matrix."""

    shape: TransformerConfig
    lexicon: Lexicon
    weights: Weights

    @classmethod
    def untrained(
        cls, shape: TransformerConfig, lexicon: Lexicon, seed: int = 0
    ) -> Self:
        """Create a randomly initialised model that predicts the unigram distribution."""
        rng = np.random.default_rng(seed)
        width = shape.width
        subtree_counts = (
            lexicon.class_counts.reshape(shape.branches**level, shape.branches, -1)
            for level in range(_SOFTMAX_LEVELS)
        )
        weights = {
            "embeddings": rng.normal(
                0, 0.3, (shape.classes + shape.embedded_tokens, width)
            ),
            "query_key": rng.normal(0, 0.1 / width, (width, width)),
            "value": rng.normal(0, width**-0.5, (width, width)),
            "expand": rng.normal(0, width**-0.5, (width, shape.hidden)),
            "contract": rng.normal(0, shape.hidden**-0.5, (shape.hidden, width)),
            "output": _init_node_weights(
                np.vstack([counts.sum(axis=2) + 1e-12 for counts in subtree_counts]),
                width,
            ),
        }
        return cls(
            shape,
            lexicon,
            {name: values.astype(np.float32) for name, values in weights.items()},
        )

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return each target's natural log probability, with one row per window and zero for padding."""
        scores = np.empty((len(windows), self.shape.stride), self._dtype)
        final_states = _aligned_zeros(
            (scores[:_SCORING_BATCH_SIZE].size, self.shape.width), scores.dtype
        )
        buffers = None
        softmax_buffers = self._room_for_choices(_TARGET_BATCH_SIZE)
        for start in range(0, len(windows), _SCORING_BATCH_SIZE):
            batch = windows[start : start + _SCORING_BATCH_SIZE]
            rows = self.lexicon.rows.take(batch[:, :-1])
            targets = batch[:, -self.shape.stride :].ravel()
            for offset in range(0, len(batch), _FORWARD_BATCH_SIZE):
                buffers = self._forward(
                    rows[offset : offset + _FORWARD_BATCH_SIZE], buffers
                )
                final_states[offset * self.shape.stride :][
                    : len(buffers.final)
                ] = buffers.final
            log_probs = self.lexicon.log_shares.take(targets).astype(scores.dtype)
            order = self._in_order_of_class(targets)
            for offset in range(0, len(order), _TARGET_BATCH_SIZE):
                paths = self._choices(
                    final_states,
                    targets,
                    softmax_buffers,
                    order[offset : offset + _TARGET_BATCH_SIZE],
                )
                log_probs[paths.order] += np.log(
                    paths.odds.take(paths.chosen) / _row_sums(paths.odds)
                ).sum(axis=0)
            log_probs *= targets != FILLING
            scores[start : start + len(batch)] = log_probs.reshape(len(batch), -1)
        return scores

    def trained(self, windows: np.ndarray, learning_rate: float) -> Self:
        """Return a copy trained with Adam for one unshuffled epoch, decaying the learning rate linearly to zero."""
        initial_params = self.flat_weights()
        params, exp_avg, exp_avg_sq, grad = (
            _aligned_zeros(initial_params.shape, initial_params.dtype) for _ in range(4)
        )
        params[:] = initial_params
        model = self.with_weights(params)
        gradients = self.with_weights(grad).weights
        # Skip the leading class embeddings: their tokens all have dedicated embeddings, so they never get a gradient.
        block_offsets = range(
            self.lexicon.rows.min() * self.shape.width,
            len(params),
            _WEIGHT_UPDATE_BLOCK_SIZE,
        )
        blocks = [
            [
                array[offset:][:_WEIGHT_UPDATE_BLOCK_SIZE]
                for array in (params, exp_avg, exp_avg_sq, grad)
            ]
            for offset in block_offsets
        ]
        scratch = _aligned_zeros((_WEIGHT_UPDATE_BLOCK_SIZE,), params.dtype)
        buffers = _ForwardBuffers.blank(self.shape, _TRAINING_BATCH_SIZE, params.dtype)
        softmax_buffers = self._room_for_choices(len(buffers.final))
        batch_starts = range(0, len(windows), _TRAINING_BATCH_SIZE)
        for step, start in enumerate(batch_starts, 1):
            model._fill_gradients(
                gradients,
                windows[start : start + _TRAINING_BATCH_SIZE],
                buffers,
                softmax_buffers,
            )
            step_size = (
                learning_rate
                * (1 - (step - 1) / len(batch_starts))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for block in blocks:
                _adam_step(*block, step_size, scratch)
        return model

    def flat_weights(self) -> np.ndarray:
        """Return a copy of all weights as one flat vector."""
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def with_weights(self, flat_weights: np.ndarray) -> Self:
        """Return a model whose weights are views into ``flat_weights``."""
        parts = np.split(
            flat_weights,
            np.cumsum([values.size for values in self.weights.values()])[:-1],
        )
        weights = {
            name: part.reshape(old.shape)
            for (name, old), part in zip(self.weights.items(), parts)
        }
        return replace(self, weights=weights)

    def gradients(self, windows: np.ndarray) -> Weights:
        """Compute the gradients of the targets' mean negative log-likelihood."""
        gradients = {
            name: np.empty_like(values) for name, values in self.weights.items()
        }
        self._fill_gradients(gradients, windows)
        return gradients

    @property
    def _dtype(self) -> np.dtype:
        return self.weights["output"].dtype

    def _fill_gradients(
        self,
        gradients: Weights,
        windows: np.ndarray,
        buffers: _ForwardBuffers | None = None,
        softmax_buffers: tuple[np.ndarray, ...] = (),
    ) -> None:
        weights, stride = self.weights, self.shape.stride
        rows = self.lexicon.rows.take(windows[:, :-1])
        targets = windows[:, -stride:].ravel()
        buffers = self._forward(rows, buffers)
        batch_shape = (len(windows), stride, -1)
        # Backward pass. Each gradient overwrites an activation that is no longer needed, since that buffer is still
        # in the CPU cache.
        d_final = self._through_choices(
            buffers.final, targets, gradients["output"], softmax_buffers
        )
        np.matmul(buffers.hidden.T, d_final, out=gradients["contract"])
        relu_mask = (buffers.hidden > 0).view(np.uint8)
        d_hidden = np.matmul(d_final, weights["contract"].T.copy(), out=buffers.hidden)
        d_hidden *= relu_mask
        np.matmul(buffers.attended.T, d_hidden, out=gradients["expand"])
        d_attended = np.matmul(
            d_hidden, weights["expand"].T.copy(), out=buffers.attended
        )
        d_attended += d_final
        np.matmul(buffers.gathered.T, d_attended, out=gradients["value"])
        d_context = np.matmul(
            d_attended, weights["value"].T.copy(), out=buffers.gathered
        ).reshape(batch_shape)
        d_scores, scratch = buffers.spare
        np.matmul(d_context, buffers.keys, out=d_scores)
        d_scores -= _repeated_row_sums(
            np.multiply(d_scores, buffers.attention, out=scratch), scratch
        )
        d_scores *= buffers.attention
        d_queries = np.matmul(
            d_scores, buffers.states, out=d_final.reshape(batch_shape)
        ).reshape(d_final.shape)
        d_states = np.matmul(buffers.attention.mT, d_context, out=buffers.states)
        d_states += np.matmul(
            d_scores.mT,
            buffers.queries.reshape(batch_shape),
            out=buffers.keys.reshape(d_states.shape),
        )
        np.matmul(buffers.own.T, d_queries, out=gradients["query_key"])
        d_query_inputs = np.matmul(
            d_queries, weights["query_key"].T.copy(), out=buffers.own
        )
        d_query_inputs += d_attended
        d_states[:, -stride:] += d_query_inputs.reshape(batch_shape)
        self._add_up_by_row(rows.ravel(), d_states, gradients["embeddings"])

    def _through_choices(
        self,
        final_states: np.ndarray,
        targets: np.ndarray,
        output: np.ndarray,
        softmax_buffers: tuple[np.ndarray, ...],
    ) -> np.ndarray:
        """Backpropagate through the hierarchical softmax.

        Overwrites ``final_states`` with its gradient and writes the node weight gradients to ``output``.
        """
        order, nodes, leaf_batch, d_logits, branch_indices = self._choices(
            final_states, targets, softmax_buffers
        )
        d_logits /= _repeated_row_sums(d_logits, np.empty_like(d_logits))
        d_logits.reshape(-1)[branch_indices] -= 1
        padding_indices = (targets.take(order) == FILLING).nonzero()[0]
        d_logits[:, padding_indices] = 0
        d_logits *= 1 / (len(targets) - len(padding_indices))
        output.fill(0)
        node_weights_t = self.weights["output"][:, :-1].mT
        level_grads = np.empty(
            (_SOFTMAX_LEVELS * len(final_states), self.shape.width), final_states.dtype
        )
        if leaf_batch:
            d_leaf_logits = _take_rows(d_logits[-1], leaf_batch.members)
            last_level = slice(-len(leaf_batch.members), None)
            np.matmul(leaf_batch.inputs.mT, d_leaf_logits, out=output[last_level])
            leaf_batch.unstack(
                d_leaf_logits @ node_weights_t[last_level].copy(),
                level_grads[-len(final_states) :],
            )
        for node, node_inputs, d_node_logits, rows in nodes:
            node_inputs.T.dot(d_node_logits, output[node])
            d_node_logits.dot(node_weights_t[node], level_grads[rows])
        total_grad, *lower_level_grads = level_grads.reshape(
            _SOFTMAX_LEVELS, *final_states.shape
        )
        for level_grad in lower_level_grads:
            total_grad += level_grad
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return _take_rows(total_grad, inverse_order, final_states)

    def _add_up_by_row(
        self, rows: np.ndarray, d_states: np.ndarray, embeddings: np.ndarray
    ) -> None:
        """Zero ``embeddings`` and scatter-add ``d_states`` into it. Only the few rows that occur are summed."""
        unique_rows = (np.bincount(rows) > 0).nonzero()[0]
        compact_indices = np.empty(len(embeddings), np.intp)
        compact_indices[unique_rows] = np.arange(len(unique_rows))
        sums = np.bincount(
            self.shape.cells.take(compact_indices.take(rows), axis=0).ravel(),
            d_states.ravel(),
        )
        embeddings.fill(0)
        embeddings[unique_rows] = sums.astype(d_states.dtype).reshape(
            len(unique_rows), -1
        )

    def _forward(
        self, rows: np.ndarray, buffers: _ForwardBuffers | None = None
    ) -> _ForwardBuffers:
        """Run the forward pass on windows of embedding row indices, reusing ``buffers`` if the batch size matches."""
        weights = self.weights
        config = self.shape
        batch_shape = (len(rows), self.shape.stride, -1)
        if buffers is None or len(buffers.states) != len(rows):
            buffers = _ForwardBuffers.blank(config, len(rows), self._dtype)
        (
            states,
            keys,
            attention,
            mask,
            scratch,
            query_inputs,
            queries,
            context,
            attended,
            final_states,
            hidden,
            zeros,
        ) = buffers
        _take_rows(weights["embeddings"], rows, states)
        # A small matmul is up to three times slower if its second operand is a transposed view.
        keys[:] = states.mT
        query_inputs.reshape(batch_shape)[:] = states[:, -config.stride :]
        np.matmul(query_inputs, weights["query_key"], out=queries)
        _exp_in_place(np.matmul(queries.reshape(batch_shape), keys, out=attention))
        attention *= mask
        attention /= _repeated_row_sums(attention, scratch[0])
        np.matmul(attention, states, out=context.reshape(batch_shape))
        np.matmul(context, weights["value"], out=attended)
        attended += query_inputs
        np.maximum(
            np.matmul(attended, weights["expand"], out=hidden), zeros, out=hidden
        )
        np.matmul(hidden, weights["contract"], out=final_states)
        final_states += attended
        return buffers

    def _room_for_choices(self, num_targets: int) -> tuple[np.ndarray, np.ndarray]:
        """Allocate softmax input and logit buffers for ``num_targets`` targets, reusable across batches."""
        inputs = np.zeros((num_targets + 1, self.shape.width + 1), self._dtype)
        inputs[:-1, -1] = 1
        return inputs, _aligned_zeros(
            (_SOFTMAX_LEVELS * num_targets, self.shape.branches), self._dtype
        )

    def _in_order_of_class(self, targets: np.ndarray) -> np.ndarray:
        # Downcast because NumPy uses radix sort for small integer types.
        return (
            self.lexicon.classes.take(targets)
            .astype(np.min_scalar_type(self.shape.classes))
            .argsort(kind="stable")
        )

    def _choices(
        self,
        final_states: np.ndarray,
        targets: np.ndarray,
        softmax_buffers: tuple[np.ndarray, ...] = (),
        order: np.ndarray | None = None,
    ) -> _SoftmaxPaths:
        """Evaluate the softmax paths of all targets, or only those in ``order``, a slice of class-sorted indices."""
        order = self._in_order_of_class(targets) if order is None else order
        classes = self.lexicon.classes.take(targets.take(order))
        branches = self.shape.branches
        inputs, logits = softmax_buffers or self._room_for_choices(len(order))
        inputs[: len(order), :-1] = final_states.take(order, axis=0)
        logits = logits[: _SOFTMAX_LEVELS * len(order)]
        node_weights = self.weights["output"]
        starts, ends = classes.searchsorted(self.shape.spans[1:])
        sizes = ends - starts
        last_level = slice(-(branches ** (_SOFTMAX_LEVELS - 1)), None)
        leaf_batch = None
        nodes = []
        # Single-row products use a different routine, so padding them would change the floating-point rounding.
        is_batched = (sizes[last_level] > 1) & (sizes[last_level] <= _STACKED_TARGETS)
        if 2 * np.count_nonzero(is_batched) > len(is_batched):
            leaf_batch = _PaddedLeafBatch.of(
                inputs, starts[last_level], sizes[last_level]
            )
            leaf_batch.unstack(
                leaf_batch.inputs @ node_weights[last_level], logits[-len(order) :]
            )
            sizes[last_level][is_batched] = 0
        remaining_nodes = sizes.nonzero()[0]
        bounds = (
            starts.take(remaining_nodes),
            ends.take(remaining_nodes),
            self.shape.spans[0].take(remaining_nodes) * len(order),
        )
        for node, start, end, level_offset in zip(
            remaining_nodes.tolist(), *(bound.tolist() for bound in bounds)
        ):
            node_inputs = inputs[start:end]
            rows = slice(level_offset + start, level_offset + end)
            nodes.append(
                (
                    node,
                    node_inputs,
                    node_inputs.dot(node_weights[node], logits[rows]),
                    rows,
                )
            )
        branch_indices = np.arange(0, logits.size, branches).reshape(
            _SOFTMAX_LEVELS, -1
        )
        branch_indices += self.shape.paths.take(classes, axis=1)
        return _SoftmaxPaths(
            order,
            nodes,
            leaf_batch,
            _exp_in_place(logits).reshape(_SOFTMAX_LEVELS, -1, branches),
            branch_indices,
        )


def _adam_step(
    params: np.ndarray,
    exp_avg: np.ndarray,
    exp_avg_sq: np.ndarray,
    grad: np.ndarray,
    step_size: float,
    scratch: np.ndarray,
) -> None:
    """Update the parameters and both moment estimates in place. Overwrites ``grad``."""
    update = scratch[: len(params)]
    _update_moving_average(exp_avg_sq, np.square(grad, out=update), 0.01)
    _update_moving_average(exp_avg, grad, 0.1)
    np.sqrt(exp_avg_sq, out=update)
    update += 1e-6
    params -= np.divide(np.multiply(exp_avg, step_size, out=grad), update, out=update)


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a cache-line-aligned array of zeros, so that SIMD accesses don't span two cache lines."""
    num_bytes = prod(shape) * dtype.itemsize
    buffer = np.zeros(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:num_bytes]
        .view(dtype)
        .reshape(shape)
    )


def _update_moving_average(
    average: np.ndarray, values: np.ndarray, alpha: float
) -> None:
    """Update an exponential moving average in place with smoothing factor ``alpha``. Overwrites ``values``."""
    # The epsilon keeps the moments of unused embeddings from decaying into subnormal floats, which are slow.
    values += 1e-20
    values -= average
    values *= alpha
    average += values


def _init_node_weights(counts: np.ndarray, width: int) -> np.ndarray:
    """Initialise each softmax node with zero weights and a bias (the last row) of log relative branch frequencies."""
    node_weights = np.zeros((len(counts), width + 1, counts.shape[1]))
    node_weights[:, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return node_weights


def _exp_in_place(logits: np.ndarray) -> np.ndarray:
    if logits.max() > _MAX_LOGIT or logits.min() < -_MAX_LOGIT:
        logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
    return np.exp(logits, out=logits)


@cache
def _ones(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    return np.ones(shape, dtype)


def _repeated_row_sums(values: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Fill each row of ``out`` with the corresponding row sum, since broadcasting along short rows is slow.

    The extra column of zeros is needed because NumPy doesn't dispatch to BLAS when the inner dimension is 1.
    """
    row_length = values.shape[-1]
    sums = np.zeros((values.size // row_length, 2), values.dtype)
    sums[:, 0] = _row_sums(values).ravel()
    np.matmul(
        sums, _ones((2, row_length), values.dtype), out=out.reshape(-1, row_length)
    )
    return out


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis using a matmul, which is several times faster for short rows."""
    return (
        values.reshape(-1, values.shape[-1]) @ _ones(values.shape[-1:], values.dtype)
    ).reshape(values.shape[:-1])


def _take_rows(
    matrix: np.ndarray, rows: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Gather rows, clipping out-of-range indices. In its default mode, ``take`` would buffer the output."""
    return matrix.take(rows, axis=0, out=out, mode="clip")
