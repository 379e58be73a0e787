"""Terms of a text: runs of ASCII letters and digits and of all other characters beyond ASCII."""

from __future__ import annotations

# Upper-case ASCII letters become lower-case ones; what is neither letter nor digit separates terms.
_CLEAN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The text's terms in order, in UTF-8; a null text has none."""
    return text.encode().translate(_CLEAN).split() if text else []
