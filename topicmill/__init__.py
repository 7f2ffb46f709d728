"""Topic classification of text tables and streams on Apache Spark."""

from topicmill.functions.text import Tokenizer
from topicmill.operators.classify import Classifier, Rule
from topicmill.operators.model import Model
from topicmill.session import get_session
from topicmill.settings import Settings
from topicmill.sources.endpoints import Endpoint
from topicmill.storage.models import ModelStore

__all__ = [
    "Classifier",
    "Endpoint",
    "Model",
    "ModelStore",
    "Rule",
    "Settings",
    "Tokenizer",
    "get_session",
]
