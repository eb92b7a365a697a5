"""Near-duplicate removal for embeddings by exact cosine similarity, with an int8-quantized prefilter."""

from shopmood.llm.embeddings.dedup import drop_near_vectors, find_near_vectors

__all__ = ["drop_near_vectors", "find_near_vectors"]
