"""Inputs: stored tables, landed feed responses, request planning and fetching."""
