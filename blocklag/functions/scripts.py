"""Classify output scripts and derive transaction kinds.

Each class is encoded as its one-byte index in `SCRIPT_CLASSES`. Unlike a string, a fixed-width code keeps
shuffles small and lets Spark use hash aggregation instead of sort aggregation.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    col,
    concat_ws,
    conv,
    endswith,
    get,
    lit,
    octet_length,
    size,
    startswith,
    substring,
    transform,
    when,
)

from blocklag.rules import DEFAULT_KIND, KIND_PRECEDENCE, SCRIPT_CLASSES

# Standard fixed-length scripts: (class, hex prefix, hash or key length in bytes, hex suffix).
_FIXED_TEMPLATES = (
    ("pubkeyhash", "76a914", 20, "88ac"),
    ("scripthash", "a914", 20, "87"),
    ("pubkey", "21", 33, "ac"),
    ("pubkey", "41", 65, "ac"),
)
# Matches OP_m, one or more public keys, OP_n, OP_CHECKMULTISIG. The possessive quantifier prevents
# the regex engine from recursing once per key.
_MULTISIG_HEX = "^(?:5[1-9A-F]|60)(?:21.{66}|41.{130})++(?:5[1-9A-F]|60)AE$"
_OP_RETURN = b"\x6a"
MAX_NULLDATA_BYTES = 40


def class_code(name: str) -> Column:
    """Return the code for a script class name."""
    return lit(SCRIPT_CLASSES.index(name)).cast("tinyint")


def class_name(code: Column) -> Column:
    """Return the script class name for a code."""
    return get(lit(list(SCRIPT_CLASSES)), code.cast("int"))


def classify_script(
    script: Column, max_nulldata_bytes: int = MAX_NULLDATA_BYTES
) -> Column:
    """Return the code of the class whose template matches the entire script. Null and empty scripts are nonstandard."""
    length = octet_length(script)
    matches = []
    for name, prefix_hex, payload_bytes, suffix_hex in _FIXED_TEMPLATES:
        prefix = bytes.fromhex(prefix_hex)
        suffix = bytes.fromhex(suffix_hex)
        has_prefix_and_suffix = startswith(script, lit(prefix)) & endswith(
            script, lit(suffix)
        )
        matches.append(
            (
                name,
                (length == len(prefix) + payload_bytes + len(suffix))
                & has_prefix_and_suffix,
            )
        )

    push_length = conv(F.hex(substring(script, 2, 1)), 16, 10).cast("int")
    is_single_short_push = (push_length == length - 2) & (
        push_length <= max_nulldata_bytes
    )
    matches.append(
        (
            "nulldata",
            startswith(script, lit(_OP_RETURN))
            & ((length == 1) | is_single_short_push),
        )
    )
    matches.append(("multisig", F.hex(script).rlike(_MULTISIG_HEX)))
    return coalesce(
        *(when(match, class_code(name)) for name, match in matches),
        class_code("nonstandard")
    )


def classify_outputs(outputs: Column) -> Column:
    """Return the class code of each output in order, or an empty array if `outputs` is null."""
    return coalesce(
        transform(outputs["pk_script"], lambda script: classify_script(script)), array()
    )


def class_count(class_codes: Column, name: str) -> Column:
    """Count occurrences of the named script class in `class_codes`."""
    return size(class_codes) - size(array_remove(class_codes, class_code(name)))


def _kind_by_precedence(has_class: Callable[[str], Column]) -> Column:
    return coalesce(
        *(when(has_class(name), name) for name in KIND_PRECEDENCE), lit(DEFAULT_KIND)
    )


def kind_from_classes(class_codes: Column) -> Column:
    """Derive a transaction's kind from the class codes of its outputs."""
    return _kind_by_precedence(
        lambda name: array_contains(class_codes, class_code(name))
    )


def kind_from_counts() -> Column:
    """Derive a transaction's kind from the count columns of its `tx_features` row."""
    return _kind_by_precedence(lambda name: col(name) > 0)


def class_combination() -> Column:
    """Concatenate the classes present in a `tx_features` row, such as `pubkeyhash+nulldata`, or return `none`."""
    combination = concat_ws(
        "+", *(when(col(name) > 0, name) for name in SCRIPT_CLASSES)
    )
    return when(combination == "", "none").otherwise(combination)
