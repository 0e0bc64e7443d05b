"""Writers of text lines, key/value reports and single-file CSV output, with exact bytes."""
