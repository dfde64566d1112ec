SELECT VMP_AMP, VMP_AMP_TYPE, BNFCode, BNF_CHAPTER, BNF_CHAPTER_CODE, BNF_SECTION, BNF_SECTION_CODE,
       BNF_PARAGRAPH, BNF_PARAGRAPH_CODE, BNF_SUBPARAGRAPH, BNF_SUBPARAGRAPH_CODE, BNF_CHEMICAL_SUBSTANCE,
       BNF_CHEMICAL_SUBSTANCE_CODE, BNF_PRESENTATION, BNF_PRESENTATION_CODE
FROM dim
