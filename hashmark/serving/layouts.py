"""JSON payload layouts for scoring requests. A payload holds feature rows in one of three layouts::

    split   {"columns": [names], "data": [[values], ...]}
    named   {"inputs": {name: [values], ...}}
    plain   {"inputs": [[values], ...]}          features matched by position

Feature names may appear in any order; unknown names and keys are ignored. If ``inputs`` is present, it
determines the layout.
"""

from collections.abc import Sequence

SPLIT, NAMED, PLAIN = LAYOUTS = ("split", "named", "plain")


def get_payload_feature_names(features: Sequence[str]) -> list[str]:
    """Return the uppercase feature names used in request payloads."""
    return [name.upper() for name in features]
