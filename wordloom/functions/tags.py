"""Tag sets and the punctuation-collapsing rule of the forward tagger."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation tags that the forward tagger folds into one label (nine tags).
# LRB, RRB and '' are deliberately not in this list and keep their own label.
PUNCTUATION_TAGS = [".", "``", "$", ";", "'", ":", "(", ")", ","]

# Label used for every collapsed punctuation tag.
COLLAPSED_TAG = "<UNK>"

# The forward tagger's fixed label list; a tag's id is its position (0 to 36).
FIXED_TAGS = [
    "PRP$", "WP$", "JJR", "VBP", "FW", "IN", "NNS", "VBD", "VBG", "LRB", "WP", "RP",
    "NNP", "JJS", "PDT", "RBS", "PRP", "DT", "CD", "NN", "VBN", "TO", "EX", "POS",
    "RB", "CC", "RRB", "WDT", "UH", "<UNK>", "NNPS", "RBR", "JJ", "WRB", "VBZ", "VB",
    "MD",
]

# Padding label of frequency-built tag vocabularies (id 0) and of word vocabularies.
PAD = "<pad>"
UNK = "<unk>"
EOS = "<eos>"


def collapse_tag(tag: Column, ignore: list[str] | None = None, to: str = COLLAPSED_TAG) -> Column:
    """Replace a punctuation tag with ``to``; any other tag (and null) is kept."""
    ignore = PUNCTUATION_TAGS if ignore is None else ignore
    return F.when(tag.isin(ignore), F.lit(to)).otherwise(tag)


def collapse_tags(tags: Column, ignore: list[str] | None = None, to: str = COLLAPSED_TAG) -> Column:
    """``collapse_tag`` applied to every element of an array of tags."""
    return F.transform(tags, lambda t: collapse_tag(t, ignore, to))


def fixed_tag_table(spark, tags: list[str] | None = None):
    """The fixed label list as a two-column table ``(tag, id)``; 37 rows."""
    tags = FIXED_TAGS if tags is None else tags
    return spark.createDataFrame([(t, i) for i, t in enumerate(tags)], "tag string, id int")
