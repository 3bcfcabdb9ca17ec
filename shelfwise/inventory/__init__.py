"""Stock reports: valuation, dead stock, ABC classes, ageing, stockouts and replenishment.

Stock on hand is never stored; it is the sum of the ledger's movements. A *position* is one
product at one warehouse.
"""
