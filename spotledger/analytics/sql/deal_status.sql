-- Each deal as new, repeated, seasonal or recurring business, with the counts behind that.
SELECT * FROM ${labeled_deals: false}
