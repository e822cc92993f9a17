"""Text corpus preprocessing for language model training.

| Package | Operators |
| --- | --- |
| `dedup` | string and chunk deduplication; near-duplicate detection for texts and embeddings |
| `filters` | quality scoring, benchmark contamination checks and secret detection |
| `pages` | main content extraction from web pages |
| `tokens` | token counting; SentencePiece segmentation sampling |

Each operator reads only the specified input columns, so other columns cannot collide with its
internal ones. The rest of the library does not depend on this package.
"""
