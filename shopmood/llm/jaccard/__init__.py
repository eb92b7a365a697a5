"""Exact Jaccard similarity join on word shingles, using set-relation skipping.

The method follows Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (2017).
"""

from shopmood.llm.jaccard.join import drop_near_copies, find_near_copies

__all__ = ["drop_near_copies", "find_near_copies"]
