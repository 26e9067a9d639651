"""Tests for secret detection and redaction. All keys and passwords are fake."""

import base64
import random
import string
import textwrap
import uuid

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_same_rows
from tillwright.llm.secrets import SecretMatcher, SecretScanner

FAKE_SECRET = "q8Zr4LxT0vWm7KpB2yNd5HsJ"
CODE_TEMPLATE = "def connect(orchard_harvest_ledger):\n    client = Client(timeout=30)\n    {}\n    return client.open()\n"


def scan_for_secrets(text, **scanner_options):
    return [
        (kind, text[start:end])
        for kind, start, end in SecretMatcher(SecretScanner(**scanner_options)).find(
            text
        )
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        ('é👍 "API_Key" : "abcd-123";', [("assign", 'API_Key" : "abcd-123')]),
        ("password=1234567 token=\n12345678 toKen=12345678", []),
        ("token=token: 12345678", []),
        ("xAKIA0123456789AB, AKIA0123456789A", [("access", "AKIA0123456789AB")]),
        (f"{'0f' * 16} {'0f' * 15}a {'0F' * 16}", [("hex", "0f" * 16)]),
        (
            f"secret={'a1' * 16}",
            [("assign", f"secret={'a1' * 16}"), ("hex", "a1" * 16)],
        ),
    ],
)
def test_detects_known_secret_patterns(text, expected):
    assert scan_for_secrets(text) == expected


@pytest.mark.parametrize(
    "line",
    [
        'private_key = "{}"',
        "Authorization: Bearer {}",
        "signingKey={}",
        "my passphrase is {}, keep it safe",
    ],
)
def test_flags_random_strings_after_sensitive_keyword_as_novel(line):
    rng = random.Random(0)
    for alphabet in (string.ascii_letters + string.digits, "0123456789ABCDEF") * 10:
        key = "".join(rng.choices(alphabet, k=24))
        assert scan_for_secrets(CODE_TEMPLATE.format(line.format(key))) == [
            ("novel", key)
        ]


@pytest.mark.parametrize(
    "line",
    [
        "auth = orchard_harvest_ledger",
        "key = default_configuration_provider",
        "credentials = DefaultCredentialsProvider()",
        f"monkey = {FAKE_SECRET}",
        f"key = None\n    retries = settings.retries\n    build = {FAKE_SECRET}",
        "if token:\n        quarry_blasting_permit = 1",
    ],
)
def test_ignores_identifiers_and_strings_outside_sensitive_context(line):
    assert scan_for_secrets(CODE_TEMPLATE.format(line)) == []


@pytest.mark.parametrize("length", [16, 32, 200])
@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
        string.ascii_lowercase,
        "0123456789ABCDEF",
    ],
)
def test_detects_every_key_in_key_file(alphabet, length):
    # The keys are fake test data.
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(50)]
    assert scan_for_secrets("".join(f"signing_key = {key}\n" for key in keys)) == [
        ("novel", key) for key in keys
    ]


def test_detects_uuid_keys_and_ignores_identifier_in_same_file():
    # The keys are fake test data.
    rng = random.Random(0)
    keys = [str(uuid.UUID(bytes=rng.randbytes(16), version=4)) for _ in range(50)]
    values = [*keys[:25], "default_configuration_provider", *keys[25:]]
    assert scan_for_secrets(
        "".join(f"signing_key = {value}\n" for value in values)
    ) == [("novel", key) for key in keys]


@pytest.mark.parametrize(
    "lead",
    ["key =\n", "private_key:\r\n" + " " * 40, "private_key: |\n\n  ", "auth:\n  - "],
)
def test_detects_secret_on_next_line_excluding_trailing_text(lead):
    assert scan_for_secrets(CODE_TEMPLATE.format(lead + FAKE_SECRET)) == [
        ("novel", FAKE_SECRET)
    ]
    assert (
        scan_for_secrets(f"{lead}{FAKE_SECRET}\ndone\n")
        == scan_for_secrets(f"{lead}{FAKE_SECRET}.encode()")
        == [("novel", FAKE_SECRET)]
    )


@pytest.mark.parametrize(
    "joint, fields",
    [
        *(
            (separator, "")
            for separator in (
                "\n",
                "\r\n",
                "\n    ",
                "\n# ",
                "\\n",
                "\\r\\n",
                '\\n" +\n    "',
                " ",
            )
        ),
        ("\n", "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0000\n\n"),
    ],
)
def test_detects_entire_private_key_body(joint, fields):
    # The key bodies are fake test data: a highly compressible first line followed by random bytes.
    rng = random.Random(0)
    for n_bytes in range(1152, 1200):
        body = joint.join(
            textwrap.wrap(
                base64.b64encode(bytes(48) + rng.randbytes(n_bytes)).decode(), 64
            )
        )
        text = joint.join(
            [
                "-----BEGIN RSA PRIVATE KEY-----",
                fields + body,
                "-----END RSA PRIVATE KEY-----",
            ]
        )
        assert scan_for_secrets(text) in ([("novel", body)], [("novel", f"n{body}")])


def test_fully_redacts_jwt_and_private_key(spark):
    # The token and key are fake test data.
    rng = random.Random(0)
    jwt_parts = (
        b'{"alg":"HS256","typ":"JWT"}',
        b'{"sub":"nobody","scope":"none"}',
        rng.randbytes(32),
    )
    token = ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in jwt_parts
    )
    body = base64.encodebytes(rng.randbytes(1200)).decode().strip()
    template = "Authorization: Bearer {}. Then\n-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----\n"
    redacted_df = documents(spark, [(1, template.format(token, body))]).select(
        SecretScanner().redacted("text", "#")
    )
    assert_same_rows(redacted_df, [(template.format("#", "#"),)])


def test_known_identifiers_suppress_detection_but_repetition_does_not():
    assert (
        scan_for_secrets(f"key: {FAKE_SECRET}, key: {FAKE_SECRET}")
        == [("novel", FAKE_SECRET)] * 2
    )
    assert scan_for_secrets(f"key: {FAKE_SECRET}", identifiers=[FAKE_SECRET]) == []


def test_scans_and_redacts_full_text_of_each_row(spark):
    long_text = generate_prose(random.Random(0), 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f"{long_text} bearer {FAKE_SECRET}"),
        *[(20, f"é secret={'a1' * 16}!")] * 2,
    ]
    scanner = SecretScanner()
    scanned_df = documents(spark, rows).select(
        "doc_id", scanner.spans("text"), scanner.redacted("text", "#")
    )
    expected = [(doc_id, [], text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    expected += [
        (
            None,
            [("novel", len(long_text) + 8, len(long_text) + 32)],
            f"{long_text} bearer #",
        )
    ]
    assert_same_rows(
        scanned_df, expected + [(20, [("assign", 2, 41), ("hex", 9, 41)], "é #!")] * 2
    )
    assert documents(spark, []).select(scanner.spans("text")).collect() == []
