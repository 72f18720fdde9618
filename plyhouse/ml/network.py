"""The outcome network as NumPy arrays, evaluated on one batch of rows inside a task.

Scaled numbers and embedded codes pass through hidden layers (linear, batch normalisation, leaky ReLU)
to three logits: Black wins, draw, White wins. Tensors are named as in the ``model_tensors`` table.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

CLASSES = 3
NORM_EPSILON = 1e-5
NEGATIVE_SLOPE = 0.05

# Rows evaluated at once; their activations then fit in a core's cache.
_ROWS_PER_CHUNK = 256


def embedding_name(index: int) -> str:
    """The tensor of the embedded input at this position."""
    return f"embedding{index + 1}" if index else "embedding"


def is_trainable(tensor: str) -> bool:
    """Whether gradients change a tensor, as opposed to it being measured from the data."""
    return not tensor.endswith(("_mean", "_var"))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Logarithms of the probabilities, which stay finite where the probabilities would underflow."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Network:
    """Tensors by name. ``slots`` gives, per embedding table, how many of a row's codes index it."""

    tensors: dict[str, np.ndarray]
    slots: tuple[int, ...]

    @classmethod
    def random(
        cls,
        numeric: int,
        tables: Sequence[tuple[int, int, int]],
        hidden: Sequence[int],
        seed: int,
    ) -> Network:
        """An untrained network for ``numeric`` numbers and embedding ``tables`` of rows, width and slots."""
        random = np.random.default_rng(seed)
        tensors = {}
        for index, (rows, width, _) in enumerate(tables):
            tensors[embedding_name(index)] = random.standard_normal((rows, width))
        widths = [
            numeric + sum(width * slots for _, width, slots in tables),
            *hidden,
            CLASSES,
        ]
        layers = [*(f"h{number + 1}" for number in range(len(hidden))), "out"]
        for layer, fan_in, units in zip(layers, widths, widths[1:]):
            tensors[f"{layer}_weight"] = random.uniform(
                -1, 1, (units, fan_in)
            ) / np.sqrt(fan_in)
            tensors[f"{layer}_bias"] = random.uniform(-1, 1, units) / np.sqrt(fan_in)
            if layer != "out":
                for name, value in {"mean": 0, "var": 1, "gamma": 1, "beta": 0}.items():
                    tensors[f"{layer}_{name}"] = np.full(units, value)
        single_precision = {
            name: values.astype(np.float32) for name, values in tensors.items()
        }
        return cls(single_precision, tuple(slots for *_, slots in tables))

    @property
    def hidden_layers(self) -> list[str]:
        """The names of the hidden layers, from the input onwards."""
        numbers = [
            int(found[1])
            for name in self.tensors
            if (found := re.match(r"h([0-9]+)_", name))
        ]
        return [f"h{number + 1}" for number in range(max(numbers, default=1))]

    @property
    def input_width(self) -> int:
        """The number of values that enter the first layer."""
        return self.tensors["h1_weight"].shape[1]

    @property
    def parameters(self) -> int:
        """The number of trainable values."""
        return sum(
            values.size for name, values in self.tensors.items() if is_trainable(name)
        )

    def summary(self) -> str:
        """One line per trainable tensor with its shape, and their total size."""
        lines = (
            f"{name}: {list(values.shape)}"
            for name, values in self.tensors.items()
            if is_trainable(name)
        )
        return "\n".join([*lines, f"trainable values: {self.parameters}"])

    def replacing(self, **tensors: np.ndarray) -> Network:
        """The same network with some tensors exchanged."""
        return Network({**self.tensors, **tensors}, self.slots)

    def quiet(self, base_rates: Sequence[float]) -> Network:
        """An untrained network changed to forecast ``base_rates``, with its embeddings close to zero.

        With dozens of embedded codes per row, random vectors would drown the signal and be memorised first.
        """
        tables = {
            name: self.tensors[name] / 100
            for name in map(embedding_name, range(len(self.slots)))
        }
        out_weight = np.zeros_like(self.tensors["out_weight"])
        return self.replacing(
            **tables,
            out_weight=out_weight,
            out_bias=np.log(base_rates, dtype=np.float32),
        )

    def after_map(self, gains: np.ndarray, shifts: np.ndarray) -> Network:
        """The network that answers numbers ``x`` as this one answers ``gains * x + shifts``."""
        weight = self.tensors["h1_weight"].copy()
        bias = self.tensors["h1_bias"].copy()
        bias += weight[:, : len(shifts)] @ shifts
        weight[:, : len(gains)] *= gains
        return self.replacing(h1_weight=weight, h1_bias=bias)

    def embed(self, numeric: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The first layer's input, in the precision of ``numeric``: scaled numbers, then each code's vector."""
        parts = [numeric]
        for index, columns in enumerate(self.split_codes(codes)):
            table = self.tensors[embedding_name(index)]
            parts.append(
                table[columns].reshape(len(codes), columns.shape[1] * table.shape[1])
            )
        return np.hstack(parts)

    def split_codes(self, codes: np.ndarray) -> list[np.ndarray]:
        """The columns of ``codes`` that belong to each embedding table."""
        return [
            codes[:, end - slots : end]
            for slots, end in zip(self.slots, np.cumsum(self.slots))
        ]

    def log_probabilities(self, numeric: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The three outcomes' log probabilities per row, in the precision of ``numeric``."""
        *hidden, (out_weight, out_bias) = (
            self._affine(name, numeric.dtype) for name in [*self.hidden_layers, "out"]
        )
        inputs = self.embed(numeric, codes)
        logits = np.empty((len(inputs), CLASSES), numeric.dtype)
        for start in range(0, len(inputs), _ROWS_PER_CHUNK):
            values = inputs[start : start + _ROWS_PER_CHUNK]
            for weight, bias in hidden:
                values = values @ weight
                values += bias
                np.maximum(values, values * NEGATIVE_SLOPE, out=values)
            logits[start : start + _ROWS_PER_CHUNK] = values @ out_weight + out_bias
        return log_softmax(logits)

    def _affine(self, layer: str, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        """A layer as one matrix and offset. Outside training, batch normalisation is affine and folds in."""

        def tensor(name: str) -> np.ndarray:
            return self.tensors[f"{layer}_{name}"].astype(dtype)

        if layer == "out":
            return tensor("weight").T, tensor("bias")
        gain = tensor("gamma") / np.sqrt(tensor("var") + NORM_EPSILON)
        return tensor("weight").T * gain, (
            tensor("bias") - tensor("mean")
        ) * gain + tensor("beta")
