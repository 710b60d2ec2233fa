"""DataFrame-to-DataFrame operators: inventory, requests, auctions, state and reports."""
