"""Text operators for preparing training corpora: deduplication, filtering, scanning, sharding and tokenising."""
