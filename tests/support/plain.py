"""Pure Python, per-message reference classifiers used to validate the Spark jobs."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence

TRIM_CHARS = "".join(map(chr, range(0x21)))
STRIP_PUNCTUATION_TABLE = str.maketrans("", "", ",#;\"'!.[]()+?:/-*")

Scores = tuple[float, float, str] | tuple[None, None, None]


def lines(raw: str | None) -> list[str]:
    parts = re.split("\r\n|\r|\n", raw or "")
    return parts if parts[-1] else parts[:-1]


def subjects(raw: str | None) -> list[str]:
    return [
        ln.partition("Subject:")[2].strip(TRIM_CHARS)
        for ln in lines(raw)
        if "Subject:" in ln
    ]


def extract_cleaned_subjects(raw: str | None) -> list[str]:
    subject_lines = (
        line for line in lines(raw) if "subject" in line.partition(" ")[0].lower()
    )
    return [
        "".join(re.findall("[0-9A-Za-z ]", line.replace("Subject: ", "")))
        for line in subject_lines
    ]


def first(values: Sequence[str]) -> str | None:
    return values[0] if values else None


def tokens(subject: str) -> list[str]:
    return re.findall("[^ \t-\r]+", subject.translate(STRIP_PUNCTUATION_TABLE).lower())


def bucket(text: str, buckets: int = 100) -> int:
    hash_code = sum(ord(char) * 31**power for power, char in enumerate(reversed(text)))
    return ((hash_code + 2**31) % 2**32 - 2**31) % buckets


def with_verdict(log_spam: float, log_ham: float) -> Scores:
    return log_spam, log_ham, "spam" if log_spam - log_ham > 1e-9 else "ham"


class WordModel:
    def __init__(self, mail: Iterable[tuple[str | None, str | None]]):
        self.counts = {"spam": Counter(), "ham": Counter()}
        for label, raw in mail:
            if label in self.counts:
                self.counts[label].update(
                    t for subject in subjects(raw) for t in tokens(subject)
                )
        self.vocabulary = set(self.counts["spam"]) | set(self.counts["ham"])

    def rows(self) -> list[tuple[str, int, int]]:
        return [
            (t, self.counts["spam"][t], self.counts["ham"][t]) for t in self.vocabulary
        ]

    def score(self, raw: str | None) -> Scores:
        subject = first(subjects(raw))
        if subject is None or not all(self.counts.values()):
            return None, None, None
        return with_verdict(
            *(self._log_score(c, tokens(subject)) for c in self.counts.values())
        )

    def _log_score(self, counts: Counter, words: list[str]) -> float:
        prior = len(counts) / sum(map(len, self.counts.values()))
        denominator = len(counts) + len(self.vocabulary)
        return math.log(prior) + math.fsum(
            math.log((1 + counts[w]) / denominator) for w in words
        )


class HashedModel:
    def __init__(self, mail: Sequence[tuple[str | None, str | None]]):
        by_label = {
            target: {
                s
                for label, raw in mail
                if label == target
                for s in extract_cleaned_subjects(raw)
            }
            for target in ("spam", "ham")
        }
        self.subjects = {
            "spam": by_label["spam"] - by_label["ham"],
            "ham": by_label["ham"],
        }
        self.counts = {
            label: Counter(
                bucket(word)
                for subject in distinct_subjects
                for word in subject.split()
            )
            for label, distinct_subjects in self.subjects.items()
        }

    def score(self, raw: str | None) -> Scores:
        subject = first(extract_cleaned_subjects(raw))
        if subject is None:
            return None, None, None
        return with_verdict(
            *(self._log_score(label, subject.split()) for label in self.counts)
        )

    def _log_score(self, label: str, words: list[str]) -> float:
        prior = (len(self.subjects[label]) + 1) / (
            sum(map(len, self.subjects.values())) + 2
        )
        counts = self.counts[label]
        likelihoods = (
            (counts[bucket(word)] + 1) / (counts.total() + 100) for word in words
        )
        return math.log(prior) + math.fsum(map(math.log, likelihoods))


def get_folder_messages(files: Iterable[dict], folder: str) -> dict[str, str]:
    """Return the decoded text of each archived message directly under ``folder``, keyed by path."""
    return {
        file["file_path"]: file["file_bytes"].decode(errors="replace")
        for file in files
        if file["file_bytes"]
        and re.fullmatch(f"{folder}/[^._/][^/]*", file["file_path"])
    }


def get_latest_labels(reports: Iterable[dict]) -> dict[int, str | None]:
    """Return the label from the latest report for each message."""
    sorted_reports = sorted(
        reports, key=lambda report: (report["reported_at"], report["report_id"])
    )
    return {report["msg_id"]: report["label"] for report in sorted_reports}


def build_merged_corpus(
    labeled: Sequence[dict], inbox: Iterable[dict], reports: Iterable[dict]
) -> dict[int, tuple[str, str | None]]:
    """Return the label and text of each training message after applying the latest reports."""
    texts = {row["msg_id"]: row["raw"] for row in (*inbox, *labeled)}
    labels = {row["msg_id"]: row["label"] for row in labeled} | get_latest_labels(
        reports
    )
    return {
        msg_id: (label, texts[msg_id])
        for msg_id, label in labels.items()
        if label in ("ham", "spam") and msg_id in texts
    }


def auc(labeled_scores: Sequence[tuple[str, float]]) -> float:
    spam, ham = (
        [score for label, score in labeled_scores if label == c]
        for c in ("spam", "ham")
    )
    return sum((s > h) + (s == h) / 2 for s in spam for h in ham) / (
        len(spam) * len(ham)
    )
