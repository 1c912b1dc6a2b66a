"""Graph algorithms that aggregate trips into edges once and then iterate only over the edges."""
