SELECT id AS accountid, name AS account,
  CASE Customer_Category__c WHEN 'Platinum' THEN '1.Platinum' WHEN 'Gold' THEN '2.Gold'
    WHEN 'Silver' THEN '3.Silver' WHEN 'Bronze' THEN '4.Bronze' ELSE '5.Unknown' END AS client_category,
  coalesce(Customer_Category__c = 'Platinum', false) AS is_platinum,
  CASE WHEN region__c IS NULL THEN NULL WHEN region__c = 'Bay Area' THEN '1.Bay Area'
    WHEN region__c = 'Rest of US' THEN '2.Rest of US'
    WHEN region__c = 'Other top 30 per capita GDP Country. (Western Europe, Singapore, Australia, NZ, Japan, Canada etc.)' THEN '3.Top 30 GDP'
    WHEN region__c = 'Other country with lower per capita GDP' THEN '4.Others' ELSE '5.Error' END AS region
FROM account
