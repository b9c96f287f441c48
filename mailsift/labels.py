"""Class labels. In numeric encodings, spam is the positive class (1)."""

SPAM = "spam"
HAM = "ham"
CLASSES = (SPAM, HAM)

# Folder for messages that have no subject line and therefore no verdict.
UNSORTED = "unsorted"
