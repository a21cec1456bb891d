"""PII detection and redaction using regular expressions and a character-level BiLSTM-CRF."""
