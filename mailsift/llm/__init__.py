"""Operators that turn a table of documents into training data for language models.

Nothing else in the library depends on this package.
"""

from mailsift.llm.conversation_repair import repair_conversations
from mailsift.llm.decontamination import Decontamination
from mailsift.llm.dialogue_grammar import EditCosts
from mailsift.llm.language_id import LanguageProfiles, ProfileSpace
from mailsift.llm.line_dedup import LineDedup
from mailsift.llm.mixing import Level, Mixture
from mailsift.llm.near_dedup import NearDuplicates
from mailsift.llm.quality import QualityModel
from mailsift.llm.secret_scan import scan_secrets
from mailsift.llm.simhash import SimHash
from mailsift.llm.source_divergence import SourceDivergence
from mailsift.llm.substring_dedup import remove_repeated_passages
from mailsift.llm.token_store import TokenStore, open_token_file
from mailsift.llm.tokenizing import TokenizerSpec
from mailsift.llm.vector_search import quantized, top_inner_products

__all__ = [
    "Decontamination",
    "EditCosts",
    "LanguageProfiles",
    "Level",
    "LineDedup",
    "Mixture",
    "NearDuplicates",
    "ProfileSpace",
    "QualityModel",
    "SimHash",
    "SourceDivergence",
    "TokenStore",
    "TokenizerSpec",
    "open_token_file",
    "quantized",
    "remove_repeated_passages",
    "repair_conversations",
    "scan_secrets",
    "top_inner_products",
]
