"""Host names that join their words.

They were written down after the training examples and settings of the address
filter were fixed, without looking at any table, so they measure what it makes of
names it was not built on.
"""

TO_BLOCK = """
bigwinslots.com aceshighpoker.net freespinsdaily.com footballbettingtips.co.uk megamillionslottery.info onlinebingoparty.com
roulettestrategy.net livesportsbets.com vipcasinoclub.eu cryptogambling.io
wildsexparty.com naughtyhousewives.com hotasiangirls.net freepornmovies.org amateurnudephotos.com sexchatroom.com
bustyblondes.net xxxvideoarchive.com realcamgirls.com fetishdating.net privateescortslondon.co.uk
onlinepharmacystore.biz cheapmedsdirect.com orderxanaxhere.com musclesteroids.net naturalmaleenhancement.com
buyweedonline.ca miracleweightloss.info slimmingteashop.com magicmushroomsforsale.com
fullversioncracks.com gamekeygen.net moviepirates.to freewindowsactivator.com torrentsearch.io premiumaccountshack.ru
fastadserver.com clicktracker.net popunderads.com adnetworkpixel.io affiliatebanners.biz
quickpaydayloan.com nocreditcheckloans.net easymoneyathome.info bitcoinprofitsystem.com binaryoptionssecrets.com
cheapreplicabags.cn swissfakewatches.ru freegiftcardclaim.info luckywinnerlotto.net
bankloginverify.info walletunlocksupport.com virusinstaller.ru botnetrental.net
massmailersoftware.biz cheapwebtraffic.com fakeiddocuments.net paidlinkfarm.com lovespellcaster.com
""".split()

TO_ALLOW = """
dailytelegraph.com.au financialtimes.com businessinsider.com localnewsnetwork.org countyrecords.gov citizensadvice.org.uk
livescience.com spaceweather.com earthobservatory.org mathisfun.com physicsforums.com chemistryworld.com
familydoctor.org childrenshospital.org cancerresearch.org sleepfoundation.org womenshealth.gov
schoolofmusic.edu openculture.com adulteducation.org readingrockets.org collegeboard.org
historytoday.com worldhistory.org ancestrylibrary.com militarymuseum.org
cookinglight.com simplyrecipes.com foodnetwork.com cheeseboard.org winespectator.com
rosegarden.org farmersalmanac.com treesforlife.org.uk dogtraining.com whalewatch.org
bikeradar.com skyscanner.net hostelworld.com nationaltrail.co.uk hikingproject.com
baseballreference.com swimmingworld.com tennisclub.org chesskids.com
sourceforge.net codeacademy.com hackernews.com opensource.org pythonweekly.com
smallbusinesstrends.com moneysavingexpert.com creditunion.org homeimprovement.net
watchmakersguild.org babynames.com winterolympics.org freewaymaps.com girlscouts.org tracktown.org
""".split()
