"""Unit tests for column expressions. Scripts, bytes and messages are synthetic, and some are deliberately malformed."""

import time
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, lit, parse_json

from blocklag.functions import (
    amounts,
    arithmetic,
    bulletins,
    clock,
    display,
    forms,
    hashes,
    messages,
    scripts,
    wire,
)
from tests.support import build
from tests.support.build import make_dataframe, make_outputs, serialise_tx
from tests.support.compare import collect_dicts


@pytest.fixture
def check(spark):
    """Return a helper that asserts a single-column function maps each input to its expected value."""

    def assert_column_results(column_fn, sql_type, cases):
        df = make_dataframe(
            spark, f"value {sql_type}", [(value,) for value, _ in cases]
        )
        results = [
            row["result"]
            for row in collect_dicts(df.select(column_fn(col("value")).alias("result")))
        ]
        assert list(zip((value for value, _ in cases), results)) == list(cases)

    return assert_column_results


def test_genesis_header_hashes_to_known_block_id(check):
    header = bytes.fromhex(
        "01000000"
        + "00" * 32
        + "3ba3edfd7a7b12b27ac72c3e67768f617fc81bc3888a51323a9fb8aa4b1e5e4a"
        "29ab5f49ffff001d1dac2b7c"
    )
    block_id = "000000000019d6689c085ae165831e934ff763ae46a2a6c172b3f1b60a8ce26f"
    check(
        lambda data: hashes.display_id(hashes.double_sha256(data)),
        "binary",
        [(header, block_id), (None, None)],
    )


def test_reverse_bytes_handles_all_byte_values(check):
    check(
        hashes.reverse_bytes,
        "binary",
        [(bytes(range(256)), bytes(range(256))[::-1]), (b"", b"")],
    )


def test_from_display_id_accepts_only_canonical_hex(check):
    cases = [
        ("0aff", b"\xff\x0a"),
        ("", b""),
        *((text, None) for text in ("0AFF", "aff", " aff", "0x0a", "éé", None)),
    ]
    check(hashes.from_display_id, "string", cases)


def test_classify_script_requires_full_match(check):
    key = "21" + "02" * 33
    hex_cases = {
        "76a914" + "11" * 20 + "88ac": "pubkeyhash",
        "76a914" + "11" * 19 + "88ac": "nonstandard",
        "6176a914" + "11" * 20 + "88ac": "nonstandard",
        "a914" + "11" * 20 + "87": "scripthash",
        "a914" + "11" * 20 + "88": "nonstandard",
        key + "ac": "pubkey",
        "41" + "04" * 65 + "ac": "pubkey",
        "41" + "04" * 33 + "ac": "nonstandard",
        "60" + key + "41" + "04" * 65 + "51ae": "multisig",
        "51" + key * 3000 + "51ae": "multisig",
        "50" + key + "51ae": "nonstandard",
        "5151ae": "nonstandard",
        "6a": "nulldata",
        "6a00": "nulldata",
        "6a28" + "11" * 40: "nulldata",
        "6a29" + "11" * 41: "nonstandard",
        "6a0211": "nonstandard",
        "": "nonstandard",
    }
    cases = [
        *((bytes.fromhex(script), name) for script, name in hex_cases.items()),
        (None, "nonstandard"),
    ]
    check(
        lambda script: scripts.class_name(scripts.classify_script(script)),
        "binary",
        cases,
    )


def test_transaction_kind_follows_output_class_precedence(check):
    cases = [
        (make_outputs(build.PUBKEYHASH, build.PUBKEY), "pubkey"),
        (make_outputs(build.SCRIPTHASH, build.PUBKEY), "scripthash"),
        (make_outputs(build.SCRIPTHASH, build.MULTISIG), "multisig"),
        (make_outputs(build.NULLDATA, build.MULTISIG), "nulldata"),
        (make_outputs(build.NULLDATA, None), "nonstandard"),
        ([None], "nonstandard"),
        ([], "pubkeyhash"),
        (None, "pubkeyhash"),
    ]
    outputs_type = "array<struct<value:bigint, pk_script:binary>>"
    check(
        lambda outputs: scripts.kind_from_classes(scripts.classify_outputs(outputs)),
        outputs_type,
        cases,
    )


def test_spent_outputs_parses_only_well_formed_transactions(check):
    one_input = [(b"\xaa" * 32, 2**32 - 1)]
    many_inputs = [(bytes([n % 256]) * 32, n) for n in range(300)]
    raw_tx = serialise_tx(one_input, signature=b"sig")

    def to_records(inputs):
        return [{"spent_txid": txid, "spent_vout": vout} for txid, vout in inputs]

    cases = [
        *(
            (serialise_tx(one_input, width=width), to_records(one_input))
            for width in (None, 2, 4, 8)
        ),
        (
            serialise_tx(many_inputs, [b""] * 260, signature=bytes(253)),
            to_records(many_inputs),
        ),
        (serialise_tx(one_input, [bytes(70_000)]), to_records(one_input)),
        (serialise_tx([], []), []),
        *((raw_tx[:length], None) for length in range(len(raw_tx))),
        (raw_tx + b"\x00", None),
        (raw_tx[:4] + b"\xff" * 9 + raw_tx[5:], None),
        (raw_tx[:41] + b"\xfe\xff\xff\xff\x7f" + raw_tx[42:], None),
        (None, None),
    ]
    check(wire.spent_outputs, "binary", cases)


def test_coin_amounts_round_to_nearest_satoshi(check):
    cases = [
        (0.0003, 30_000),
        (2.5e-8, 3),
        (-2.5e-8, -3),
        (21.5, 2_150_000_000),
        (1e300, None),
        (None, None),
    ]
    check(amounts.satoshis, "double", cases)


def test_power_of_two_floor_is_exact_up_to_bigint_max(check):
    cases = [(0, 0), (1, 1), (3, 2), (4, 4), (2**60 - 1, 2**59), (2**63 - 1, 2**62)]
    check(amounts.power_of_two_floor, "bigint", cases)


def test_floor_and_ceil_div_handle_negative_values(check):
    check(
        lambda value: arithmetic.floor_div(value, 10),
        "bigint",
        [(-11, -2), (-10, -1), (-1, -1), (0, 0), (19, 1)],
    )
    check(
        lambda value: arithmetic.ceil_div(value, 10),
        "bigint",
        [(-11, -1), (-10, -1), (-1, 0), (0, 0), (11, 2)],
    )


def test_utc_date_ignores_session_time_zone(check):
    cases = [
        (build.T - build.US, date(2024, 1, 30)),
        (build.T, date(2024, 1, 31)),
        (None, None),
    ]
    check(clock.utc_date, "timestamp", cases)


def test_display_formats(check):
    check(
        display.duration_text,
        "double",
        [(850.000001, "14m 10s"), (4445.9, "74m 5s"), (0.5, "0m 0s")],
    )
    check(
        lambda total: display.format_percent(lit(1), total),
        "bigint",
        [(7, "14.29%"), (1, "100.00%"), (32, "3.13%")],
    )
    check(
        display.kind_label,
        "string",
        [("pubkeyhash", "Standard"), ("bulletin", "bulletin"), (None, None)],
    )
    check(
        display.size_band,
        "double",
        [(349.9, "small"), (350.0, "avg"), (10_000.0, "large"), (None, None)],
    )


def test_parse_message_fields_requires_single_valid_json_object(check):
    valid = [
        '{"type":"tx"}',
        ' {"type" : "tx"}\n',
        '{"peer":{"type":"x"},"type":"tx"}',
        '{"type":"\\u0074x"}',
    ]
    invalid = [
        None,
        "",
        "null",
        "[]",
        '[{"type":"tx"}]',
        '{"type":"tx"',
        '{"type":"tx"} x',
        "{'type':'tx'}",
    ]
    invalid += [
        '{"type":"tx"},{"type":"tx"}',
        '{"type":"tx"}]',
        '{"type":"tx","size":NaN}',
        '{"type":"tx",}',
    ]
    cases = [*((text, "tx") for text in valid), *((text, None) for text in invalid)]
    check(lambda text: messages.parse_message_fields(text)["type"], "string", cases)


def test_parse_message_size_accepts_numbers_and_plain_decimal_strings(check):
    cases = [
        ("250.5", 250.5),
        ("-3", -3.0),
        ("1e3", 1000.0),
        ('"23434"', 23434.0),
        ('"-1.5"', -1.5),
    ]
    cases += [
        (text, None)
        for text in (
            '"1e3"',
            '" 5"',
            '"5\\n"',
            '"NaN"',
            '""',
            "true",
            "null",
            "[1]",
            "{}",
        )
    ]
    check(lambda text: messages.parse_message_size(parse_json(text)), "string", cases)


def test_iso_instant_requires_date_time_and_offset(check):
    noon = datetime(2024, 2, 1, 12, tzinfo=timezone.utc)
    cases = [
        (text, noon)
        for text in (
            "2024-02-01T12:00:00Z",
            "2024-02-01T17:30:00.000+05:30",
            "2024-02-01T11:00-01",
        )
    ]
    cases += [
        (text, noon)
        for text in ("20240201T120000Z", "20240201T1730+0530", "2024-02-01T12Z")
    ]
    cases += [
        (f"2024-02-01T12:00:00{separator}5Z", noon.replace(microsecond=500_000))
        for separator in ",."
    ]
    cases += [
        (text, None)
        for text in (
            "2024-02-01T12:00:00",
            "2024-02-01",
            "2024-02-30T12:00:00Z",
            "soon",
            None,
        )
    ]
    check(messages.iso_instant, "string", cases)


def test_bulletin_text_is_reassembled_across_outputs(check):
    def make_text_outputs(text, value=600):
        data = text.encode()
        chunks = (
            data[offset : offset + 20].ljust(20, b"\0")
            for offset in range(0, len(data), 20)
        )
        return make_outputs(
            *(b"\x76\xa9\x14" + chunk + b"\x88\xac" for chunk in chunks), value=value
        )

    change_outputs = make_outputs(
        b"\x76\xa9\x14" + build.digest(b"change")[:20] + b"\x88\xac", value=600
    )
    ascii_text = "a notice that takes three outputs to spell out"
    multibyte_text = "nineteen bytes and ☂ is cut in two"
    cases = [
        (make_text_outputs(ascii_text) + change_outputs, ascii_text),
        (make_text_outputs(multibyte_text), multibyte_text),
        (make_text_outputs("too well paid to be a bulletin", value=1_000_000), None),
        (make_text_outputs("short"), None),
        (make_text_outputs("\0" * 40), None),
        (change_outputs * 5, None),
        ([None, *make_outputs(None)], None),
        (None, None),
    ]
    outputs_type = "array<struct<value:bigint, pk_script:binary>>"
    check(
        lambda outputs: bulletins.join_text_fragments(
            bulletins.extract_text_fragments(outputs)
        ),
        outputs_type,
        cases,
    )


def test_script_form_keeps_opcodes_and_replaces_data_with_placeholders(check):
    cases = [
        (build.PUBKEYHASH, "DUP HASH160 <20> EQUALVERIFY CHECKSIG"),
        (build.MULTISIG, "N <33> <33> N CHECKMULTISIG"),
        (build.NONSTANDARD, "0 <20>"),
        (b"\x6a\x4c\x50" + b"words " * 13 + b"..", "RETURN <80>"),
        (b"\x6a\x4d\x00\x01" + bytes(256) + b"\xfe", "RETURN <256> OP_FE"),
        (b"\x00" + b"unbroken_prose " * 400 + b"\xac", "0 <text> CHECKSIG"),
        (b"\x76\x14\x01", "DUP <cut>"),
        (b"\x4e\xff\xff\xff\xff", "<cut>"),
        (b"\x4d", "<cut>"),
        (b"", "<empty>"),
    ]
    check(forms.script_form, "binary", cases)


def test_parses_script_with_100k_opcodes_in_under_one_second():
    start_time = time.process_time()
    assert forms._parse_script_template(b"\x76\xac" * 50_000) == " ".join(
        ["DUP CHECKSIG"] * 50_000
    )
    assert time.process_time() - start_time < 1


def test_script_family_ignores_data_sizes_and_repeated_tokens(check):
    cases = [
        ("N <33> <65> <33> N CHECKMULTISIG", "N <data> N CHECKMULTISIG"),
        ("NOP " * 5000 + "N NOP", "NOP N NOP"),
    ]
    check(forms.script_family, "string", cases)
