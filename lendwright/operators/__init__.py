"""DataFrame operations that give exact results and stay evenly distributed under data skew."""
