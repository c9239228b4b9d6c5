"""Word splitting for search and resampling. A word is a maximal run of ASCII alphanumerics and non-ASCII characters."""

# ``bytes.translate`` table for UTF-8: lower-cases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def split_words(data: bytes) -> list[bytes]:
    """Split UTF-8 text into words, lower-casing only A-Z."""
    return data.translate(WORD_TRANSLATION_TABLE).split()
