-- Deal labels in which repeated business needs an earlier deal of equal value.
SELECT * FROM ${labeled_deals: true}
