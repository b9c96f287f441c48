"""Classify mail as spam or ham by subject line, using Apache Spark."""

from mailsift.errors import MailsiftError
from mailsift.models.hashed import HashedFeatures, HashedModel
from mailsift.models.ml_stages import SubjectClassifier
from mailsift.models.texts import classify_texts
from mailsift.models.word import WordModel
from mailsift.models.word_stages import WordClassifier, WordClassifierModel
from mailsift.plans.erasure import MailStores, erase_messages
from mailsift.plans.hashed import build_hashed_model, classify_with_hashed_model
from mailsift.plans.syncing import sync_word_model
from mailsift.plans.word import build_word_model, classify_with_word_model
from mailsift.session import build_session
from mailsift.sources.scratch import scratch_scope
from mailsift.sources.snapshots import read_published

__all__ = [
    "HashedFeatures",
    "HashedModel",
    "MailStores",
    "MailsiftError",
    "SubjectClassifier",
    "WordClassifier",
    "WordClassifierModel",
    "WordModel",
    "build_hashed_model",
    "build_session",
    "build_word_model",
    "classify_texts",
    "classify_with_hashed_model",
    "classify_with_word_model",
    "erase_messages",
    "read_published",
    "scratch_scope",
    "sync_word_model",
]
