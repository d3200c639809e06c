"""Composed plans: the reward analysis, writing jobs, named jobs over a tables folder, reference SQL."""
