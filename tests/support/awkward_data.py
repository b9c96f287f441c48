"""Generate a synthetic dataset with many edge cases, including deliberately corrupted text."""

from __future__ import annotations

from pathlib import Path
from random import Random

from tests.support.mail import timestamp_at, message, write_data_dir

WORDS = {
    "spam": [
        "win",
        "WIN",
        "cash",
        "free",
        "$5",
        "pills!",
        "prize",
        "off_50%",
        "e-mail",
        "now",
    ],
    "ham": [
        "meeting",
        "Notes",
        "re:",
        "budget",
        "lunch",
        "free",
        "(draft)",
        "for",
        "café",
        "now",
    ],
}
SEPARATORS = ["", "|", "a|b", "a;b", "\\s+", "!!!", "`q`", "Subject:", "Subject: "]
CONTROL_CHAR_WORDS = ["\t", "x\ty", "\x01", "\x01z", "z\x00", "\x0b", "\x0c", "\x1f"]
UNICODE_WORDS = [
    "ΟΔΟΣ",
    "İz",
    "Straße",
    "日本",
    "🙂",
    "\u00a0",
    "\u2028",
    "\u0085",
    "\ufeff",
]
# The last word's string hash is the minimum signed 32-bit integer.
EDGE_CASE_WORDS = [
    *SEPARATORS,
    *CONTROL_CHAR_WORDS,
    *UNICODE_WORDS,
    "polygenelubricants",
]
SUBJECT_PREFIXES = [
    "Subject:",
    "subject: ",
    "SUBJECT: ",
    "X-Subject: ",
    "> Subject: ",
    " Subject: ",
]
OTHER_LINES = [
    "To: x@example.test",
    "",
    "   ",
    " ",
    "\t",
    "Subjective view",
    " folded on",
]
LINE_ENDINGS = ["\n", "\n", "\r\n", "\r"]

MODEL_TEXTS = [
    "0.55\n0.45\n2\n2\n3\nwin;3;0\nfree;1;1\nmeeting;0;2\n",
    "5E-1\r\n.5\r\n9\r\n11\r\n18\r\nwin;3;0\r\nwin;1;4\r\n\r\nnow;1;2;extra\r\nfor;2",
    "0.5\n0.5\n1\n1\n1\n;1;1\ncash;x;1\nneg;-1;1\npad;1;1 \nwin;1;1\n",
    "1\r1.\r1\r1\r999999999999999999\rnil;0;0\rWIN;007;0\r cash;1;0\rbig;999999999999999999;0\r\r",
    "0.5\n0.5\n1\n1\n1",
    "0.5\n0.5\n1\n1\n1\nlong;1000000000000000000;1\nsep;1;1\u2028\nwide;１;1\n",
    "NaN\n0.5\n1\n1\n1\nwin;1;0\n",
    "0.0\n1.0\n1\n1\n1\nwin;1;0\nwin;2;0\n",
    "0.5\n1.5\n1\n1\n1\n",
    " 0.5\n0.5d\n1\n1\n1\n",
    "0.5\n0.5\n0\n1\n1\n",
    "0.5\n0.5\n1\n1\nwin;1;0\ncash;1;0\n",
    "0.5\n0.5\n1\n1\n",
    "\n",
    "",
    None,
]

FILE_NAMES = [
    "{}.eml",
    "{}",
    "copy of {}",
    "100% {}",
    "a%20{}",
    "saved+{}",
    "{} (2).gz",
]
SKIPPED_NAMES = [".index-{}", "_state-{}", "old/{}", "spam/{}", "year=2024/{}"]


def write(folder: Path, seed: int = 7) -> str:
    rng = Random(seed)
    labeled = _generate_labeled_mail(rng)
    inbox = _generate_inbox_mail(rng)
    texts = [
        _subject(rng, "spam" if n % 2 else "ham").replace("free", "\n")
        for n in range(60)
    ]
    return write_data_dir(
        folder,
        labeled_mail=labeled,
        inbox_mail=inbox,
        mail_reports=_generate_reports(rng, labeled + inbox),
        mailboxes=[
            (
                n,
                f"user{n}@example.test",
                ["a.test", "global", None, "A.test"][n % 4],
                n or None,
            )
            for n in range(18)
        ],
        mail_files=_generate_mail_files(rng),
        model_files=list(enumerate(MODEL_TEXTS, start=1)),
        documents=list(enumerate([None, *texts, "", None])),
        labels=[*((n, n % 2) for n in range(30)), (30, None), (31, 2), (999, 0)],
    )


def _subject(rng: Random, label: str) -> str:
    length = rng.choice([0, 1, 1, 2, 3, 3, 4, 6, 9, 70])
    pools = [WORDS[label]] * 6 + [
        EDGE_CASE_WORDS,
        EDGE_CASE_WORDS,
        [f"rare{rng.randrange(150)}"],
    ]
    return " ".join(rng.choice(rng.choice(pools)) for _ in range(length))


def _generate_raw_message(rng: Random, label: str) -> str | None:
    if rng.random() < 0.06:
        return rng.choice([None, "", "\n", "Subject:", "no header at all"])
    prefixes = ["Subject: "] * 8 + SUBJECT_PREFIXES
    n_subjects = rng.choice([1, 1, 2])
    lines = [rng.choice(prefixes) + _subject(rng, label) for _ in range(n_subjects)]
    lines += rng.choices([*OTHER_LINES, lines[0]], k=rng.randrange(4))
    rng.shuffle(lines)
    text = "".join(line + rng.choice(LINE_ENDINGS) for line in lines)
    return text if rng.random() < 0.7 else text.rstrip("\r\n")


def _generate_mailbox_id(rng: Random) -> int | None:
    return rng.choice([1, 1, 4, None, 99, rng.randrange(18), rng.randrange(18)])


def _generate_labeled_mail(rng: Random) -> list[tuple]:
    rows = []
    for msg_id in range(-20, 330):
        label = rng.choice(["spam", "ham"])
        noisy_label = rng.choice([label] * 16 + ["spam", "ham", None, "Spam", "ham "])
        # Leave entire weeks empty and give many messages the same midnight timestamp.
        day = rng.choice([-29, -28, -22, -8, -7, -1])
        received_at = timestamp_at(days=day, hours=rng.choice([0, 23.9]))
        rows.append(
            (
                msg_id,
                noisy_label,
                _generate_mailbox_id(rng),
                received_at,
                _generate_raw_message(rng, label),
            )
        )
    return [*rows, (330, "ham", 1, timestamp_at(days=0), message("!!!"))]


def _generate_inbox_mail(rng: Random) -> list[tuple]:
    rows = []
    # The first few IDs overlap with the labeled mail. Day 6 has a US daylight saving time gap.
    for msg_id in [*range(320, 620), 2**62]:
        received_at = timestamp_at(
            days=rng.choice([0, 1, 2, 6, 7, 8]), minutes=30 * rng.randrange(9)
        )
        received_at += (
            timestamp_at(microseconds=rng.choice([0, 0, 0, 1])) - timestamp_at()
        )
        sent_at = rng.choice(
            [
                None,
                received_at,
                received_at - (timestamp_at(hours=1) - timestamp_at()),
                timestamp_at(days=-3),
            ]
        )
        campaign_message = message(rng.choice(["Win cash", "WIN,  cash!", "hi"]))
        raw = (
            campaign_message
            if rng.random() < 0.35
            else _generate_raw_message(rng, rng.choice(["spam", "ham"]))
        )
        rows.append((msg_id, _generate_mailbox_id(rng), sent_at, received_at, raw))
    rows += [
        (620, 1, None, timestamp_at(days=20), None),
        *rng.choices(rows, k=30),
        *[rows[40]] * 60,
    ]
    rng.shuffle(rows)
    return rows


def _generate_reports(rng: Random, mail: list[tuple]) -> list[tuple]:
    rows = []
    reported_mail = [
        *rng.sample(mail, 220),
        (5000, None, None, timestamp_at(days=1), None),
    ]
    for report_id in range(420):
        msg_id, _, _, received_at, _ = rng.choice(reported_mail)
        delay = (
            timestamp_at(hours=rng.choice([-30, 0, 0, 5, 24, 72, 72.0000001, 200]))
            - timestamp_at()
        )
        label = rng.choice(["spam", "ham"] * 4 + [None, "unsure"])
        rows.append(
            (report_id, msg_id, label, max(received_at, timestamp_at()) + delay)
        )
    rows += rng.choices(rows, k=30)
    rng.shuffle(rows)
    return rows


def _generate_mail_files(rng: Random) -> list[tuple]:
    rows = []
    for index in range(160):
        folder = rng.choice(["ham", "spam", "inbox"] * 4 + ["drafts", "inbox_old"])
        name = rng.choice(FILE_NAMES * 4 + SKIPPED_NAMES).format(index)
        text = (
            _generate_raw_message(
                rng, folder if folder in WORDS else rng.choice(list(WORDS))
            )
            or ""
        )
        payloads = [text.encode()] * 4 + [
            text.encode("latin-1", "ignore"),
            text.encode()[:-2],
        ]
        content = rng.choice([*payloads, b"Subject: \xed\xa0\x80 \xf0\x9f win\xff"])
        rows.append((f"{folder}/{name}", content))
    return rows
