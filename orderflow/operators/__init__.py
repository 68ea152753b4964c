"""DataFrame-to-DataFrame operators of the order data flow. None of them triggers an action."""
