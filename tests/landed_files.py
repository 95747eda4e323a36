"""Files as they land, for tests."""

import os


def write_file(path, text):
    """Write text exactly as given (line ends included) and return the path."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path
